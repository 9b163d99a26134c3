SELECT source_system,
       CASE WHEN created_at IS NULL THEN 'unknown' WHEN created_at < '2025-09-14' THEN 'before' ELSE 'after' END AS era,
       count(*) AS export_rows, count(DISTINCT ticket_id) AS tickets,
       count(*) FILTER (in_reimport_pair) AS reimport_rows, count(*) FILTER (NOT is_kept) AS dropped_rows,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM export_lines
GROUP BY ALL
