SELECT grain, period, count(*) AS refund_count, sum(refund_amount_norm)::DECIMAL(28,2) AS refund_value,
       refund_value::DOUBLE / refund_count AS average_refund
FROM period_lines
WHERE has_refund
GROUP BY grain, period
