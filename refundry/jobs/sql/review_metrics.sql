WITH marked AS (
    SELECT *, guess IN ('confirmed', 'likely') AS flagged,
           verdict IN ('confirmed', 'likely') AS upheld FROM review_entries
), counts AS (
    SELECT sheet_id, bool_and(verdict = '') AS untouched, count(*) AS total_rows, count(*) FILTER (is_reviewed) AS n,
           count(*) FILTER (NOT is_reviewed AND verdict <> '') AS invalid_labels,
           count(*) FILTER (is_reviewed AND guess = verdict) AS k,
           1.96 * sqrt(k * (n - k) / nullif(n, 0) + 0.9604) AS margin,
           count(*) FILTER (is_reviewed AND flagged AND upheld) AS tp,
           count(*) FILTER (is_reviewed AND flagged AND NOT upheld) AS fp,
           count(*) FILTER (is_reviewed AND NOT flagged AND upheld) AS fn,
           count(*) FILTER (is_reviewed AND NOT flagged AND NOT upheld) AS tn,
           count(*) FILTER (is_reviewed AND sureness = 'low') AS low_confidence,
           count(*) FILTER (verdict = 'ambiguous') AS human_ambiguous,
           avg((guess = verdict)::INTEGER) FILTER (is_reviewed AND verdict <> 'ambiguous') AS accuracy_excl_ambiguous
    FROM marked
    GROUP BY sheet_id
)
SELECT sheet_id, CASE WHEN untouched THEN 'pending' WHEN n >= 40 THEN 'complete' ELSE 'partial' END AS status,
       total_rows, n AS reviewed, invalid_labels, k AS correct, n - k AS incorrect,
       k / nullif(n, 0) AS accuracy, (n - k) / nullif(n, 0) AS error_rate,
       if(k = 0 AND n > 0, 0, (k + 1.9208 - margin) / (n + 3.8416)) AS ci_low,
       if(k = n AND n > 0, 1, (k + 1.9208 + margin) / (n + 3.8416)) AS ci_high,
       tp, fp, fn, tn, low_confidence, human_ambiguous, accuracy_excl_ambiguous
FROM counts
