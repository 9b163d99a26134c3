WITH steps AS (
    SELECT quarter,
           unnest(['raw', 'duplicates', 'deduplicated', 'scaling', 'canonical']) AS item,
           unnest([raw_refund_rows, -duplicate_refund_rows_removed, canonical_refund_rows, 0, canonical_refund_rows])
               AS refund_count,
           unnest([raw_export_inr, less_reimport_duplicates_inr, after_dedupe_inr, less_legacy_paise_scaling_inr,
                   canonical_inr]) AS refund_value_inr,
           unnest(['All exported amounts as they stand, paise and rupees mixed.',
                   'Copies of tickets that deduplication dropped, in their own units.',
                   'One line per ticket, units still mixed.',
                   'Effect of converting the remaining legacy amounts to rupees.',
                   'One line per ticket, in rupees: the figure to report.']) AS note
    FROM quarterly_bridge
), splits(section, period, item, amount) AS (
    SELECT 'C_source_system_canonical', 'all', source_system, refund_amount_norm FROM kept_lines
    UNION ALL SELECT 'D_monthly_canonical', month, 'all reasons', refund_amount_norm FROM kept_lines
    UNION ALL SELECT 'E_quarterly_canonical', quarter, 'all reasons', refund_amount_norm FROM kept_lines
    UNION ALL SELECT 'F_reason_canonical', 'all', refund_reason_code, refund_amount_norm FROM refund_lines
    UNION ALL SELECT 'G_agent_canonical', 'all', agent_id, refund_amount_norm FROM refund_lines
)
SELECT 'A_total_bridge' AS section, 'all' AS period, * EXCLUDE (quarter) FROM steps WHERE quarter = 'TOTAL'
UNION ALL
SELECT 'B_quarterly_bridge', * FROM steps WHERE quarter <> 'TOTAL' AND item <> 'deduplicated'
UNION ALL
SELECT section, period, item, count(amount), coalesce(sum(amount), 0)::DECIMAL(28,2),
       'Part of the canonical total, in rupees.'
FROM splits
WHERE item IS NOT NULL
GROUP BY section, period, item
