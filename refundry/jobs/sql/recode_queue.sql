SELECT ticket_id, if(ai_code_mismatch, 'code_mismatch', 'gw_specific_reason') AS queue_reason, c.refund_reason_code,
       ai_topic, ai_suggested_codes, refund_amount_norm, agent_name, agent_notes
FROM classified_refunds c
JOIN kept_lines USING (ticket_id)
JOIN roster_assignment USING (ticket_id)
WHERE ai_code_mismatch OR ai_gw_specific_reason
