WITH tickets AS (
    SELECT ticket_id, o.order_id,
           format('{} (refund={}, replacement_issued={})', ticket_id, if(has_refund, 'Y', 'N'),
                  coalesce(replacement_issued, '')) AS entry
    FROM kept_lines
    JOIN order_resolution o USING (ticket_id)
)
SELECT own.ticket_id, own.order_id, count(other.ticket_id) AS siblings,
       coalesce(string_agg(other.entry, '; ' ORDER BY other.ticket_id), '') AS other_tickets_same_order
FROM tickets own
LEFT JOIN tickets other ON other.order_id = own.order_id AND other.ticket_id <> own.ticket_id
WHERE own.ticket_id IN (SELECT ticket_id FROM review_labels)
GROUP BY own.ticket_id, own.order_id
