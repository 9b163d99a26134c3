SELECT refund_reason_code AS choice, false AS is_all, refund_count, refund_value,
       coalesce(pct_of_value, 0) AS pct_of_value, average_refund, median_refund
FROM reason_summary
UNION ALL
SELECT 'All', true, coalesce(sum(refund_count), 0)::BIGINT, coalesce(sum(refund_value), 0)::DECIMAL(28,2),
       coalesce(sum(pct_of_value), 0), coalesce(sum(refund_value)::DOUBLE / sum(refund_count), 0),
       CASE WHEN count(*) = 1 THEN min(median_refund) END
FROM reason_summary
