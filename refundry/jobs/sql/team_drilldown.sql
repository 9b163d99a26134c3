SELECT (row_number() OVER (ORDER BY agent_id, agent_name, tier, site))::INTEGER AS list_no,
       team, agent_id, agent_name, tier, site, attended, refund_count, refund_value, refund_rate, team_rate, z_vs_team,
       (SELECT count(*) FROM agent_totals WHERE outside_normal_range_for_team) AS outliers_all_teams,
       (SELECT max(abs(z_vs_team)) FROM agent_totals) AS max_abs_z_all_teams
FROM agent_totals
WHERE team = (SELECT min(team) FROM agent_totals)
