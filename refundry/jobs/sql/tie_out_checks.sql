WITH ours(check_name, value) AS (
    SELECT 'unique_ids', count(*) FROM kept_lines
    UNION ALL SELECT 'canon_count', count(*) FROM refund_lines
    UNION ALL SELECT 'canon_total', coalesce(sum(refund_amount_norm), 0) FROM refund_lines
    UNION ALL SELECT 'raw_total', raw_export_inr FROM quarterly_bridge WHERE quarter = 'TOTAL'
), sides(check_name, a, b) AS (
    SELECT check_name, ours.value, theirs.value FROM ours JOIN independent_totals theirs ON measure = check_name
    UNION ALL
    SELECT 'monthly_totals', count(*), count(*) FILTER (abs(refund_value - value) < 0.01)
    FROM (SELECT * FROM period_refunds WHERE grain = 'month')
    FULL JOIN (SELECT * FROM independent_totals WHERE measure = 'month_total') USING (period)
    UNION ALL
    SELECT 'bridge_closes', count(*),
           count(*) FILTER (bridge_check_inr = 0) FROM quarterly_bridge WHERE quarter <> 'TOTAL'
    UNION ALL
    SELECT 'reason_value', sum(refund_value),
           (SELECT value FROM ours WHERE check_name = 'canon_total') FROM reason_summary
    UNION ALL
    SELECT 'agent_month_value', sum(refund_value), (SELECT value FROM ours WHERE check_name = 'canon_total')
    FROM agent_monthly
    UNION ALL
    SELECT 'agent_month_count', sum(refund_count)::BIGINT, (SELECT value FROM ours WHERE check_name = 'canon_count')
    FROM agent_monthly
)
SELECT check_name, coalesce(a, 0)::DECIMAL(28,2) AS left_value, b::DECIMAL(28,2) AS right_value,
       abs(left_value - right_value) < 0.01 AS passed
FROM sides
