WITH cases AS (
    SELECT * FROM graded_refunds WHERE case_no > 0
), buckets(breakdown, bucket, amount) AS (
    SELECT 'class', unnest(['confirmed', 'likely', 'ambiguous', 'total']), NULL::DECIMAL(18,2)
    UNION ALL SELECT 'class', unnest([exception_class, 'total']), refund_amount_norm FROM cases
    UNION ALL SELECT 'confirmed_by_tier', coalesce(agent_tier::VARCHAR, 'unknown'), refund_amount_norm
              FROM cases WHERE case_no = 1
    UNION ALL SELECT 'cross_ticket_by_basis', order_id_basis, refund_amount_norm FROM cases WHERE case_no = 5
    UNION ALL SELECT 'cross_ticket_by_reason', coalesce(refund_reason_code, 'unknown'), refund_amount_norm
              FROM cases WHERE case_no = 5
)
SELECT breakdown, bucket, count(amount) AS cases, coalesce(sum(amount), 0)::DECIMAL(28,2) AS refund_value
FROM buckets
GROUP BY breakdown, bucket
