SELECT month, coalesce(refund_reason_code, 'unknown') AS refund_reason_code, count(*) AS refund_count,
       sum(refund_amount_norm)::DECIMAL(28,2) AS refund_value
FROM refund_lines
GROUP BY 1, 2
