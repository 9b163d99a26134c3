SELECT ticket_id, source_system, export_seq, created_at, month, refund_reason_code, refund_amount_norm,
       in_reimport_pair,
       min(batch) OVER (PARTITION BY ticket_id) AS first_batch, batch AS kept_batch
FROM (SELECT *, strftime(exported_at, '%Y') || 'Q' || quarter(exported_at) AS batch FROM export_lines)
QUALIFY is_kept
