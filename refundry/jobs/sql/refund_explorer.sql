SELECT ticket_id, created_at, refund_amount_norm, refund_amount_raw, refund_reason_code, replacement_issued,
       agent_name, agent_team, agent_tier, product_name, order_channel, source_system, agent_notes
FROM canonical_tickets
WHERE has_refund
  AND month IN ('2026-01', '2026-02', '2026-03')
  AND refund_reason_code IN ('GW-OTHER', 'RETURN-QC-OK', 'DUP-PAYMENT')
  AND agent_tier = 1
  AND source_system = 'helpdesk'
  AND order_channel IN ('web', 'app', 'marketplace')
