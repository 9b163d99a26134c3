SELECT grouped_by,
       if(grouped_by LIKE '%month%', month, 'ALL') AS month,
       if(grouped_by LIKE '%reason%', coalesce(refund_reason_code, 'unknown'), 'ALL') AS refund_reason_code,
       if(grouped_by LIKE '%agent%', coalesce(agent_id, 'unknown'), 'ALL') AS agent_id,
       count(*) AS refund_count, sum(refund_amount_norm)::DECIMAL(28,2) AS refund_value
FROM (
    SELECT *, unnest(['month+reason+agent', 'month+reason', 'month+agent', 'reason+agent',
                      'month', 'reason', 'agent', 'total']) AS grouped_by
    FROM refund_lines
)
GROUP BY 1, 2, 3, 4
