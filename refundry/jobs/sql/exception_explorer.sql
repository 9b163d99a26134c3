SELECT ticket_id, customer_id, order_id, refund_amount_norm, refund_reason_code, replacement_issued, agent_id,
       agent_name, created_at, confidence, evidence_source, order_id_basis
FROM exception_register
WHERE exception_class IN ('confirmed', 'likely')
