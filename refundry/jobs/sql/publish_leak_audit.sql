SELECT *, forbidden_columns = '' AND rows_with_ticket_id = 0 AS safe
FROM (
    SELECT 'exception_register', count(*), 'agent_name,agent_notes,customer_message',
           count(*) FILTER (contains(r::VARCHAR, 'TK-'))
    FROM exception_register r
    UNION ALL
    SELECT 'agent_totals', count(*), 'agent_name', count(*) FILTER (contains(r::VARCHAR, 'TK-')) FROM agent_totals r
    UNION ALL
    SELECT 'public_exception_export', count(*), '', count(*) FILTER (contains(r::VARCHAR, 'TK-'))
    FROM public_exception_export r
    UNION ALL
    SELECT 'public_agent_export', count(*), '', count(*) FILTER (contains(r::VARCHAR, 'TK-')) FROM public_agent_export r
    UNION ALL
    SELECT 'public_ledger', count(*), '', count(*) FILTER (contains(r::VARCHAR, 'TK-')) FROM public_ledger r
    UNION ALL
    SELECT 'public_review_summary', count(*), '',
           count(*) FILTER (contains(r::VARCHAR, 'TK-')) FROM public_review_summary r
) scans(report, row_count, forbidden_columns, rows_with_ticket_id)
