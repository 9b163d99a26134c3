WITH reasons AS (
    SELECT refund_reason_code, count(*) AS refund_count, sum(refund_amount_norm)::DECIMAL(28,2) AS refund_value,
           refund_value::DOUBLE / refund_count AS average_refund, median(refund_amount_norm::DOUBLE) AS median_refund
    FROM refund_lines
    WHERE refund_reason_code IS NOT NULL
    GROUP BY refund_reason_code
)
SELECT *, 100 * refund_count / sum(refund_count) OVER () AS pct_of_count,
       100 * refund_value::DOUBLE / nullif(sum(refund_value) OVER (), 0)::DOUBLE AS pct_of_value
FROM reasons
