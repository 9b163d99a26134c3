SELECT t.ticket_id, source_system, export_seq, created_at, first_response_at, resolved_at, status, contact_channel,
       urgency, language_code, t.customer_id, product_sku, t.agent_id, assigned_team, transfers, csat_score,
       refund_reason_code, replacement_issued, customer_message, agent_notes, refund_amount_raw, in_reimport_pair,
       scale_divisor, refund_amount_norm, has_refund,
       o.* EXCLUDE (ticket_id), p.* EXCLUDE (sku), c.care_plus, c.signup_date, a.* EXCLUDE (ticket_id, agent_id),
       month, quarter, is_attended
FROM kept_lines t
JOIN order_resolution o ON o.ticket_id = t.ticket_id
JOIN roster_assignment a ON a.ticket_id = t.ticket_id
LEFT JOIN products p ON p.sku = t.product_sku
LEFT JOIN shop_customers c ON c.customer_id = t.customer_id
