SELECT dimension, dimension_value, count(*) AS tickets, count(*) FILTER (has_refund) AS refunds,
       coalesce(sum(refund_amount_norm), 0)::DECIMAL(28,2) AS refund_value,
       refunds / tickets AS refund_rate, refund_value::DOUBLE / nullif(refunds, 0) AS avg_refund
FROM canonical_tickets UNPIVOT (dimension_value FOR dimension IN (family, order_channel, care_plus, product_sku))
WHERE is_attended
GROUP BY dimension, dimension_value
