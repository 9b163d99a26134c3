WITH pairs AS (
    SELECT arg_min(refund_amount_raw, export_seq) FILTER (source_system = 'legacy_fd')
           = 100 * (arg_min(refund_amount_raw, export_seq) FILTER (source_system = 'helpdesk'))::DECIMAL(28,2) AS exact
    FROM export_lines
    WHERE in_reimport_pair AND has_refund
    GROUP BY ticket_id
), ratios AS (
    SELECT source_system, refund_amount_raw::DOUBLE / retail_price_inr::DOUBLE AS raw,
           CASE WHEN is_kept THEN refund_amount_norm::DOUBLE / retail_price_inr::DOUBLE END AS scaled
    FROM export_lines
    JOIN products ON sku = product_sku AND retail_price_inr <> 0
)
SELECT (SELECT count(*) FROM pairs) AS pairs_with_refund,
       (SELECT count(*) FILTER (exact) / nullif(count(*), 0) FROM pairs) AS pairs_exact_x100,
       median(raw) FILTER (source_system = 'helpdesk') AS median_raw_ratio_helpdesk,
       median(raw) FILTER (source_system = 'legacy_fd') AS median_raw_ratio_legacy,
       median(scaled) FILTER (source_system = 'helpdesk') AS median_scaled_ratio_helpdesk,
       median(scaled) FILTER (source_system = 'legacy_fd') AS median_scaled_ratio_legacy
FROM ratios
