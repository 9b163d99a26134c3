SELECT *, violations = 0 AS passed
FROM (
    SELECT 'rows_add_up', count(*),
           abs(count(*) - (SELECT count(*) FROM kept_tickets) - (SELECT count(*) FROM dropped_duplicates))
    FROM ticket_export
    UNION ALL SELECT 'kept_ids_unique', count(*), count(*) - count(DISTINCT ticket_id) FROM kept_tickets
    UNION ALL SELECT 'dropped_ids_kept', count(*),
                     count(*) FILTER (ticket_id NOT IN (SELECT ticket_id FROM kept_tickets))
              FROM dropped_duplicates
    UNION ALL SELECT 'dropped_all_legacy', count(*),
                     count(*) FILTER (source_system <> 'legacy_fd') FROM dropped_duplicates
    UNION ALL SELECT 'exception_ids_unique', count(*), count(*) - count(DISTINCT ticket_id)
              FROM exception_grades WHERE case_no > 0
) checks(check_name, examined, violations)
