WITH guesses AS (
    SELECT r.order_join = 'order_id' AS quoted, r.order_id, g.case_no, count(o.order_id) AS options,
           max([o.order_date::VARCHAR, o.order_id])[2] AS guess
    FROM order_resolution r
    JOIN kept_lines t USING (ticket_id)
    LEFT JOIN exception_grades g USING (ticket_id)
    LEFT JOIN shop_orders o
           ON o.customer_id = t.customer_id AND o.sku = t.product_sku AND o.order_date <= t.created_at::DATE
    WHERE r.order_join IN ('order_id', 'fallback_cust_sku')
    GROUP BY ticket_id, r.order_join, r.order_id, g.case_no
)
SELECT candidates, count(*) FILTER (quoted) AS tested, count(*) FILTER (quoted AND guess = order_id) AS recovered,
       recovered / nullif(tested, 0) AS accuracy, count(*) FILTER (NOT quoted) AS inferred,
       count(*) FILTER (NOT quoted AND case_no = 5) AS inferred_cross_ticket_flags,
       inferred * (1 - accuracy) AS expected_wrong
FROM (VALUES (0, '0'), (1, '1'), (2, '2'), (3, '3+')) bands(band, candidates)
LEFT JOIN guesses ON least(options, 3) = band
GROUP BY candidates
