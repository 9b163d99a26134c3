SELECT ticket_id, source_system, refund_amount_norm,
       regexp_extract_all(agent_notes,
           '(?:[rR][sS]\.?[\t-\r\x{85}\p{Z}]*|\()([0-9]{2,6})', 1)::INTEGER[] AS quoted_amounts,
       len(list_filter(quoted_amounts, lambda quoted: abs(quoted - refund_amount_norm) < 1)) > 0 AS agrees
FROM refund_lines
WHERE len(quoted_amounts) > 0
