SELECT prefix, count(id) AS distinct_ids, count(DISTINCT pseudonym) AS distinct_pseudonyms,
       count(*) FILTER (bearers > 1) AS colliding_ids, colliding_ids = 0 AS collision_free
FROM (SELECT unnest(['case', 'customer', 'order', 'agent', 'sku']) AS prefix)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY pseudonym) AS bearers FROM id_pseudonyms) USING (prefix)
GROUP BY prefix
