SELECT drop_id, count(*) FILTER (outcome = 'matched') AS matched,
       count(*) FILTER (outcome = 'mismatched') AS mismatched,
       count(*) FILTER (outcome = 'absent') AS absent, count(*) FILTER (outcome = 'unlisted') AS unlisted,
       count(*) FILTER (outcome = 'bad') AS bad_entries, mismatched = 0 AND matched >= 5 AS passed
FROM checksum_outcomes
GROUP BY drop_id
