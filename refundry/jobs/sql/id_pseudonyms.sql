-- Every id that is not blank, with its kind and its pseudonym.
WITH ids AS (
    SELECT DISTINCT unnest(['case', 'customer', 'order', 'agent', 'sku']) AS prefix,
           unnest([ticket_id, customer_id, o.order_id, agent_id, product_sku]) AS id
    FROM kept_lines
    JOIN order_resolution o USING (ticket_id)
)
SELECT *, prefix || '-' || upper(left(sha256(prefix || '|' || id), 10)) AS pseudonym
FROM ids
WHERE regexp_matches(id, '[^\t-\r\x{85}\p{Z}]')
