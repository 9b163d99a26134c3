SELECT measure, period, coalesce(value, 0)::DECIMAL(28,2) AS value
FROM (
    SELECT 'rows', 'all', count(*) FROM ticket_export
    UNION ALL SELECT 'unique_ids', 'all', count(DISTINCT ticket_id) FROM ticket_export
    UNION ALL SELECT 'raw_total', 'all', sum(refund_amount_raw) FROM export_lines
    UNION ALL SELECT 'canon_count', 'all', count(*) FROM refund_lines
    UNION ALL SELECT 'canon_total', 'all', sum(refund_amount_norm) FROM refund_lines
    UNION ALL SELECT 'month_total', coalesce(left(created_text, 7), 'unknown'), sum(refund_amount_norm)
              FROM refund_lines GROUP BY ALL
) figures(measure, period, value)
