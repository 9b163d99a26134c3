WITH refunds AS (
    SELECT * REPLACE (agent_tier::VARCHAR AS agent_tier) FROM canonical_tickets WHERE has_refund
), seen AS (
    SELECT DISTINCT facet, facet_value
    FROM refunds UNPIVOT (facet_value FOR facet IN (
        month, refund_reason_code, agent_team, agent_tier, agent_name, source_system, order_channel))
)
SELECT *, row_number() OVER (
              PARTITION BY facet
              ORDER BY if(facet = 'agent_tier', try_cast(facet_value AS INTEGER), 0), facet_value)::INTEGER AS sort_no
FROM seen
