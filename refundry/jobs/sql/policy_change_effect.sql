WITH dated AS (
    SELECT coalesce(agent_team, 'unknown') AS team, created_at >= '2025-10-01' AS late, has_refund::INT AS refunded,
           csat_score AS score
    FROM kept_lines JOIN roster_assignment USING (ticket_id)
    WHERE is_attended AND created_at IS NOT NULL
)
SELECT if(grouping(team) = 1, 'all', 'team') AS scope, coalesce(team, 'all') AS agent_team,
       count(*) FILTER (NOT late) AS attended_before, count(*) FILTER (late) AS attended_after,
       avg(refunded) FILTER (NOT late) AS rate_before, avg(refunded) FILTER (late) AS rate_after,
       (rate_after - rate_before) / nullif(sqrt(avg(refunded) * (1 - avg(refunded))
           * (1 / nullif(attended_before, 0) + 1 / nullif(attended_after, 0))), 0) AS rate_z,
       count(score) FILTER (NOT late) AS scored_before, count(score) FILTER (late) AS scored_after,
       avg(score) FILTER (NOT late) AS csat_before, avg(score) FILTER (late) AS csat_after,
       csat_after - csat_before AS csat_change,
       sqrt(var_samp(score) FILTER (NOT late) / scored_before + var_samp(score) FILTER (late) / scored_after)
           AS csat_change_se
FROM dated
GROUP BY ROLLUP (team)
