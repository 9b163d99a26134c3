WITH possible(lookup, outcome) AS (
    SELECT 'order', unnest(['order_id', 'order_id_not_found', 'fallback_cust_sku', 'unmatched'])
    UNION ALL SELECT 'roster', unnest(['in_window', 'outside_window', 'agent_not_in_roster'])
    UNION ALL SELECT 'product', unnest(['found', 'not_found'])
    UNION ALL SELECT 'customer', unnest(['found', 'not_found'])
), actual AS (
    SELECT ticket_id, unnest(['order', 'roster', 'product', 'customer']) AS lookup,
           unnest([order_join, roster_match,
                   if(product_sku IN (SELECT sku FROM products), 'found', 'not_found'),
                   if(customer_id IN (SELECT customer_id FROM shop_customers), 'found', 'not_found')]) AS outcome
    FROM canonical_tickets
)
SELECT lookup, outcome, count(ticket_id) AS tickets,
       count(ticket_id) / (SELECT nullif(count(*), 0) FROM kept_lines) AS ticket_share
FROM possible
LEFT JOIN actual USING (lookup, outcome)
GROUP BY lookup, outcome
