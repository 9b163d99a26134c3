WITH teams AS (
    SELECT agent_team, agent_tier, count(*) FILTER (is_attended) AS attended, count(*) FILTER (has_refund) AS refunds,
           coalesce(sum(refund_amount_norm), 0)::DECIMAL(28,2) AS refund_value,
           refunds / nullif(attended, 0) AS refund_rate,
           count(*) FILTER (has_refund AND is_attended) / nullif(attended, 0) AS attended_refund_rate,
           refund_value::DOUBLE / nullif(refunds, 0) AS avg_refund
    FROM kept_lines
    JOIN roster_assignment USING (ticket_id)
    WHERE agent_team IS NOT NULL
    GROUP BY agent_team, agent_tier
)
SELECT *, refunds / nullif(sum(refunds) OVER (), 0) AS share_of_refunds,
       refund_value::DOUBLE / nullif(sum(refund_value) OVER (), 0)::DOUBLE AS share_of_refund_value
FROM teams
