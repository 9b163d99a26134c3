SELECT coalesce(quarter, 'TOTAL') AS quarter,
       count(refund_amount_raw) AS raw_refund_rows,
       coalesce(sum(refund_amount_raw), 0)::DECIMAL(28,2) AS raw_export_inr,
       count(refund_amount_raw) FILTER (NOT is_kept) AS duplicate_refund_rows_removed,
       coalesce(-sum(refund_amount_raw) FILTER (NOT is_kept), 0)::DECIMAL(28,2) AS less_reimport_duplicates_inr,
       coalesce(sum(refund_amount_raw) FILTER (is_kept), 0)::DECIMAL(28,2) AS after_dedupe_inr,
       coalesce(sum(refund_amount_norm - refund_amount_raw) FILTER (is_kept), 0)::DECIMAL(28,2)
           AS less_legacy_paise_scaling_inr,
       count(refund_amount_norm) FILTER (is_kept) AS canonical_refund_rows,
       coalesce(sum(refund_amount_norm) FILTER (is_kept), 0)::DECIMAL(28,2) AS canonical_inr,
       (raw_export_inr + less_reimport_duplicates_inr + less_legacy_paise_scaling_inr - canonical_inr)::DECIMAL(28,2)
           AS bridge_check_inr
FROM export_lines
GROUP BY ROLLUP (export_lines.quarter)
