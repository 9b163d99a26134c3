SELECT ticket_id, created_at, source_system, agent_id, customer_id, refund_amount_norm
FROM refund_lines
WHERE refund_reason_code = 'GW-OTHER' AND refund_amount_norm > 500
