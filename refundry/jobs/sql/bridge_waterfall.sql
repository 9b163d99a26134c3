WITH converted AS (
    SELECT coalesce(quarter, 'TOTAL') AS quarter,
           coalesce(sum(refund_amount_norm - refund_amount_raw), 0) AS scaling,
           coalesce(-sum(refund_amount_norm) FILTER (NOT is_kept), 0) AS duplicates
    FROM export_lines
    GROUP BY ROLLUP (export_lines.quarter)
), steps(quarter, step_order, step_no, step, amount) AS (
    SELECT quarter, 'dedupe_first', unnest([1, 2, 3, 4]), unnest(['raw', 'duplicates', 'scaling', 'canonical']),
           unnest([raw_export_inr, less_reimport_duplicates_inr, less_legacy_paise_scaling_inr, canonical_inr])
    FROM quarterly_bridge
    UNION ALL
    SELECT quarter, 'scale_first', unnest([1, 2, 3, 4]), unnest(['raw', 'scaling', 'duplicates', 'canonical']),
           unnest([raw_export_inr, scaling, duplicates, canonical_inr])
    FROM quarterly_bridge
    JOIN converted USING (quarter)
)
SELECT quarter, step_order, step_no, step, amount::DECIMAL(28,2) AS value_inr,
       if(step_no = 4, amount, sum(amount) OVER (PARTITION BY quarter, step_order ORDER BY step_no))::DECIMAL(28,2)
           AS running_inr
FROM steps
