SELECT o.order_id, ticket_id, has_refund, replacement_issued
FROM kept_lines
JOIN order_resolution o USING (ticket_id)
WHERE o.order_id IN (SELECT order_id FROM order_resolution JOIN review_labels USING (ticket_id))
