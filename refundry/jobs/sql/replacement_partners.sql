WITH tickets AS (
    SELECT ticket_id, o.order_id, order_join, has_refund, replacement_issued
    FROM kept_lines
    JOIN order_resolution o USING (ticket_id)
)
SELECT r.ticket_id, r.order_id, r.order_join, min(p.ticket_id) AS cross_ticket_partner, count(*) AS partner_count
FROM tickets r
JOIN tickets p ON p.order_id = r.order_id AND p.ticket_id <> r.ticket_id
WHERE r.has_refund AND p.replacement_issued = 'Y'
GROUP BY ALL
