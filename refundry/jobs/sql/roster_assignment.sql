WITH candidates AS (
    SELECT t.ticket_id, t.agent_id, a.* EXCLUDE (agent_id),
           coalesce(t.created_at::DATE >= from_date AND (to_date IS NULL OR t.created_at::DATE <= to_date), false)
               AS covers
    FROM kept_lines t
    LEFT JOIN agent_roster a ON a.agent_id = t.agent_id
)
SELECT ticket_id, agent_id, name AS agent_name, team AS agent_team, tier AS agent_tier, site AS agent_site,
       shift AS agent_shift,
       CASE WHEN name IS NULL THEN 'agent_not_in_roster' WHEN covers THEN 'in_window' ELSE 'outside_window' END
           AS roster_match
FROM candidates
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY covers DESC, from_date DESC, roster_line DESC) = 1
