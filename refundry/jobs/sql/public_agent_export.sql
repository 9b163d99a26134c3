SELECT * EXCLUDE (agent_name) REPLACE (
    coalesce((SELECT pseudonym FROM id_pseudonyms WHERE prefix = 'agent' AND id = agent_id), agent_id) AS agent_id)
FROM agent_totals
