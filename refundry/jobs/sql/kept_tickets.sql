SELECT ticket_id, source_system, export_seq, created_at, status, refund_reason_code, in_reimport_pair,
       refund_amount_raw, scale_divisor, refund_amount_norm, has_refund, month, quarter, is_attended
FROM kept_lines
