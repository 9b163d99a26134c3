WITH busy AS (
    SELECT agent_team, a.agent_id, agent_name, count(*) AS refund_count,
           count(*) FILTER (refund_reason_code = 'GW-OTHER') / count(*) AS gw_share
    FROM refund_lines
    JOIN roster_assignment a USING (ticket_id)
    WHERE agent_team IS NOT NULL AND agent_name IS NOT NULL
    GROUP BY agent_team, a.agent_id, agent_name
    HAVING count(*) >= 15
)
SELECT *, avg(gw_share) OVER (PARTITION BY agent_team) AS team_gw_share, gw_share - team_gw_share AS gw_delta_vs_team
FROM busy
