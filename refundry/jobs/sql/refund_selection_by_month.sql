SELECT strftime(created_at, '%Y-%m') AS month, refund_reason_code, count(*) AS refund_count,
       sum(refund_amount_norm)::DECIMAL(28,2) AS refund_value, refund_value::DOUBLE / refund_count AS average_refund
FROM refund_explorer
GROUP BY 1, 2
