-- Under the opening view. A ticket counts for a value of a facet if no other facet's list stops it.
WITH lists(facet, allowed) AS (
    VALUES ('month', ['2026-01', '2026-02', '2026-03']), ('agent_tier', ['1']), ('source_system', ['helpdesk']),
           ('refund_reason_code', ['GW-OTHER', 'RETURN-QC-OK', 'DUP-PAYMENT']),
           ('order_channel', ['web', 'app', 'marketplace']), ('exception_class', ['confirmed', 'likely'])
), refunds AS (
    SELECT * REPLACE (agent_tier::VARCHAR AS agent_tier) FROM canonical_tickets WHERE has_refund
), cells AS (
    SELECT 'refunds' AS page, ticket_id, refund_amount_norm, facet, facet_value
    FROM refunds UNPIVOT INCLUDE NULLS (facet_value FOR facet IN (
        month, refund_reason_code, agent_team, agent_tier, agent_name, source_system, order_channel))
    UNION ALL
    SELECT 'exceptions', ticket_id, refund_amount_norm, facet, facet_value
    FROM exception_register UNPIVOT INCLUDE NULLS (facet_value FOR facet IN (exception_class, evidence_source))
), tested AS (
    SELECT *, coalesce(list_contains(allowed, facet_value), false) AS chosen,
           (allowed IS NOT NULL AND NOT chosen)::INTEGER AS stops,
           sum(stops) OVER (PARTITION BY page, ticket_id) AS all_stops
    FROM cells LEFT JOIN lists USING (facet)
), described AS (
    SELECT page, facet, facet_value, chosen, if(stops = all_stops, refund_amount_norm, NULL) AS amount
    FROM tested WHERE facet_value IS NOT NULL
    UNION ALL
    SELECT page, 'all', 'all', true, any_value(refund_amount_norm)
    FROM tested WHERE all_stops = 0 GROUP BY page, ticket_id
    UNION ALL
    SELECT unnest(['refunds', 'exceptions']), 'all', 'all', true, NULL
)
SELECT page, facet, facet_value, chosen, count(amount) AS refund_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS refund_value, avg(amount) AS average_refund
FROM described
GROUP BY ALL
