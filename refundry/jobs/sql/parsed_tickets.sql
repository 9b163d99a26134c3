SELECT ticket_id, source_system, export_seq, created_at, first_response_at, resolved_at, refund_amount_raw,
       transfers, csat_score
FROM export_lines
