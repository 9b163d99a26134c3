WITH keyed(table_name, key_name, parts) AS (
    SELECT 'ticket_export', 'ticket_id', [ticket_id] FROM ticket_export
    UNION ALL SELECT 'shop_orders', 'order_id', [order_id] FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'customer_id+sku', [customer_id, sku] FROM shop_orders
    UNION ALL SELECT 'shop_customers', 'customer_id', [customer_id] FROM shop_customers
    UNION ALL SELECT 'products', 'sku', [sku] FROM products
    UNION ALL SELECT 'agent_roster', 'agent_id', [agent_id] FROM agent_roster
), sizes AS (
    SELECT table_name, key_name, parts, list_count(parts) = len(parts) AS complete,
           count(*) AS n FROM keyed GROUP BY ALL
)
SELECT table_name, key_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS null_keys,
       count(*) FILTER (complete) AS distinct_keys,
       count(*) FILTER (complete AND n > 1) AS repeated_keys,
       coalesce(max(n) FILTER (complete), 0) AS largest_group,
       repeated_keys = 0 AS is_unique
FROM (VALUES ('ticket_export', 'ticket_id'), ('shop_orders', 'order_id'), ('shop_orders', 'customer_id+sku'),
             ('shop_customers', 'customer_id'), ('products', 'sku'), ('agent_roster', 'agent_id')) k(table_name,
             key_name)
LEFT JOIN sizes USING (table_name, key_name)
GROUP BY table_name, key_name
