SELECT ticket_id, source_system, export_seq, created_at, month, refund_reason_code, refund_amount_norm, order_id,
       order_join, agent_id, agent_team, roster_match
FROM canonical_tickets
