SELECT DISTINCT drop_id, file_name, outcome AS finding, actual_digest
FROM checksum_outcomes
WHERE outcome IN ('mismatched', 'absent', 'unlisted')
