WITH agents AS (
    SELECT agent_id, agent_name, team, tier, site,
           count(*) FILTER (is_attended) AS attended,
           count(*) FILTER (has_refund) AS refund_count,
           coalesce(sum(refund_amount_norm), 0)::DECIMAL(28,2) AS refund_value,
           count(*) FILTER (has_refund AND is_attended) AS refund_attended,
           refund_attended / nullif(attended, 0) AS refund_rate,
           refund_value::DOUBLE / nullif(refund_count, 0) AS avg_refund,
           refund_value::DOUBLE / nullif(attended, 0) AS value_per_ticket
    FROM assigned_tickets
    GROUP BY agent_id, agent_name, team, tier, site
), pooled AS (
    SELECT *, (sum(attended) OVER teams)::BIGINT AS team_att, (sum(refund_attended) OVER teams)::BIGINT AS team_ref
    FROM agents
    WINDOW teams AS (PARTITION BY team)
)
SELECT *, team_ref / nullif(team_att, 0) AS team_rate,
       (refund_rate - team_rate) / nullif(sqrt(team_rate * (1 - team_rate) / nullif(attended, 0)), 0) AS z_vs_team,
       coalesce(abs(z_vs_team) > 3, false) AS outside_normal_range_for_team
FROM pooled
