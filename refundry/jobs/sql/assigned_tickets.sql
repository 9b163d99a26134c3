-- The tickets whose agent's name, team, tier and site are all known.
SELECT t.*, a.agent_name, a.agent_team AS team, a.agent_tier AS tier, a.agent_site AS site
FROM kept_lines t
JOIN roster_assignment a USING (ticket_id)
WHERE a.agent_name IS NOT NULL AND a.agent_team IS NOT NULL AND a.agent_tier IS NOT NULL AND a.agent_site IS NOT NULL
