SELECT *, violations = 0 AS passed
FROM (
    SELECT unnest(['agent_in_window', 'order_customer_agrees', 'order_sku_agrees', 'product_found', 'customer_found'])
               AS check_name,
           count(*) AS examined,
           unnest([count(*) FILTER (roster_match <> 'in_window'), count(*) FILTER (order_cust_mismatch),
                   count(*) FILTER (order_sku_mismatch), count(*) - count(family), count(*) - count(care_plus)])
               AS violations
    FROM canonical_tickets
)
