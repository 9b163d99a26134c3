SELECT ticket_id, source_system, export_seq, created_at, status, refund_amount_raw, refund_reason_code,
       in_reimport_pair
FROM export_lines
WHERE NOT is_kept
