SELECT count(*) AS refund_count, coalesce(sum(refund_amount_norm), 0)::DECIMAL(28,2) AS refund_value,
       refund_value::DOUBLE / nullif(refund_count, 0) AS average_refund
FROM refund_explorer
