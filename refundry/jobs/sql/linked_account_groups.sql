WITH RECURSIVE links AS (
    SELECT unnest([t.customer_id, o.customer_id]) AS account, unnest([o.customer_id, t.customer_id]) AS other
    FROM kept_lines t
    JOIN shop_orders o USING (order_id)
    WHERE t.customer_id <> o.customer_id
), reached(origin, account) AS (
    SELECT account, account FROM links GROUP BY account HAVING account < min(other)
    UNION
    SELECT origin, other FROM reached JOIN links USING (account) WHERE other > origin
), members AS (
    SELECT account AS customer_id, min(origin) AS group_id FROM reached GROUP BY account
), totals AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_size, count(refund_amount_norm) AS group_refunds,
           coalesce(sum(refund_amount_norm), 0)::DECIMAL(28,2) AS group_refund_value
    FROM members
    LEFT JOIN refund_lines USING (customer_id)
    GROUP BY group_id
)
SELECT customer_id, totals.* FROM members JOIN totals USING (group_id)
