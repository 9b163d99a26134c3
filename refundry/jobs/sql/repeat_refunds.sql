WITH payouts AS (
    SELECT ticket_id, o.order_id, order_join,
           refund_amount_norm FROM refund_lines JOIN order_resolution o USING (ticket_id)
)
SELECT own.*, count(*) + 1 AS same_amount_tickets, min(other.ticket_id) AS other_ticket_id
FROM payouts own
JOIN payouts other ON other.order_id = own.order_id AND other.refund_amount_norm = own.refund_amount_norm
WHERE other.ticket_id <> own.ticket_id
GROUP BY ALL
