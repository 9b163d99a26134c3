WITH resolved AS (
    SELECT t.ticket_id, t.customer_id, t.product_sku, t.order_id IS NOT NULL AS quoted,
           coalesce(t.order_id, (
               SELECT o.order_id
               FROM shop_orders o
               WHERE o.customer_id = t.customer_id AND o.sku = t.product_sku AND o.order_date <= t.created_at::DATE
               ORDER BY o.order_date DESC, o.order_id DESC
               LIMIT 1)) AS order_id
    FROM kept_lines t
)
SELECT r.ticket_id, r.order_id,
       CASE WHEN quoted AND o.order_id IS NOT NULL THEN 'order_id'
            WHEN quoted THEN 'order_id_not_found'
            WHEN o.order_id IS NOT NULL THEN 'fallback_cust_sku'
            ELSE 'unmatched' END AS order_join,
       o.order_date, o.channel AS order_channel, o.qty, o.order_value_inr, o.lot_code,
       order_join = 'order_id' AND coalesce(o.customer_id <> r.customer_id, true) AS order_cust_mismatch,
       order_join = 'order_id' AND coalesce(o.sku <> r.product_sku, true) AS order_sku_mismatch
FROM resolved r
LEFT JOIN shop_orders o ON o.order_id = r.order_id
