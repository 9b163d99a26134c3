WITH declared(table_name, column_name) AS (
    SELECT 'ticket_export', column_name FROM (DESCRIBE ticket_export)
    UNION ALL SELECT 'shop_orders', column_name FROM (DESCRIBE shop_orders)
    UNION ALL SELECT 'shop_customers', column_name FROM (DESCRIBE shop_customers)
    UNION ALL SELECT 'products', column_name FROM (DESCRIBE products)
    UNION ALL SELECT 'agent_roster', column_name FROM (DESCRIBE agent_roster)
), all_rows AS (
    SELECT 'ticket_export' AS table_name, COLUMNS(*)::VARCHAR FROM ticket_export
    UNION ALL BY NAME SELECT 'shop_orders' AS table_name, COLUMNS(*)::VARCHAR FROM shop_orders
    UNION ALL BY NAME SELECT 'shop_customers' AS table_name, COLUMNS(*)::VARCHAR FROM shop_customers
    UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*)::VARCHAR FROM products
    UNION ALL BY NAME SELECT 'agent_roster' AS table_name, COLUMNS(*)::VARCHAR FROM agent_roster
), cells AS (
    SELECT table_name, column_name, coalesce(cell, '') = '' AS blank,
           CASE WHEN column_name IN ('order_date', 'from_date', 'to_date', 'exported_at') THEN try_cast(cell AS DATE)
                WHEN column_name IN ('created_at', 'first_response_at', 'resolved_at') AND cell NOT LIKE '0000%'
                     AND regexp_full_match(cell, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(cell, '%Y-%m-%d %H:%M')::DATE END AS day
    FROM all_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, count(blank) AS row_count, count(*) FILTER (blank) AS blank_count,
       min(day) AS first_day, max(day) AS last_day
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
