SELECT if(check_name IN ('unique_ids', 'canon_count', 'canon_total', 'raw_total', 'monthly_totals'),
          'recomputation', 'structural') AS section,
       'all' AS subject, unnest(['checks', 'failing']) AS metric,
       unnest([count(*), count(*) FILTER (NOT passed)])::DOUBLE AS value
FROM quality_checks
GROUP BY section
UNION ALL
SELECT 'unit_evidence', 'all', metric, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM unit_scale_evidence POSITIONAL JOIN note_amount_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'samples', sample_name, unnest(['n', 'tp', 'fp', 'fn', 'tn', 'precision', 'recall']),
       unnest([n, tp, fp, fn, tn, "precision", recall])
FROM holdout_metrics
UNION ALL
SELECT 'review', sheet_id::VARCHAR, unnest(['reviewed', 'correct', 'accuracy', 'ci_low', 'ci_high', 'fp', 'fn']),
       unnest([reviewed, correct, accuracy, ci_low, ci_high, fp, fn])
FROM review_metrics
