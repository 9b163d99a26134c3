SELECT grain, period, count(*) AS tickets, count(*) FILTER (is_attended) AS attended,
       count(*) FILTER (is_attended AND has_refund) AS attended_refunds,
       attended_refunds / nullif(attended, 0) AS refund_rate,
       coalesce(sum(refund_amount_norm), 0)::DECIMAL(28,2) AS refund_value,
       avg(count(*)) OVER (PARTITION BY grain) AS mean_tickets
FROM period_lines
WHERE created_at IS NOT NULL
GROUP BY grain, period
