WITH marked AS (
    SELECT *, coalesce(predicted_class IN ('confirmed', 'likely'), false) AS flagged,
           coalesce(reviewer_exception_class IN ('confirmed', 'likely'), false) AS upheld,
           CASE WHEN starts_with(sample_group, 'exc_') THEN 'class'
                WHEN predicted_topic = 'unknown' THEN 'abstain'
                WHEN predicted_topic = reviewer_topic THEN 'right'
                ELSE 'wrong' END AS outcome
    FROM sample_labels
)
SELECT sample_name, count(*) AS n, count(*) FILTER (flagged AND upheld) AS tp,
       count(*) FILTER (flagged AND NOT upheld) AS fp,
       count(*) FILTER (NOT flagged AND upheld) AS fn, n - tp - fp - fn AS tn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       count(*) FILTER (outcome = 'class') AS exc_rows,
       count(*) FILTER (outcome = 'class' AND predicted_class = reviewer_exception_class) AS exc_class_correct,
       n - exc_rows AS topic_n, count(*) FILTER (outcome <> 'class' AND upheld) AS nonflag_missed,
       count(*) FILTER (outcome = 'right') AS topic_correct, count(*) FILTER (outcome = 'wrong') AS topic_wrong,
       count(*) FILTER (outcome = 'abstain') AS topic_abstain
FROM marked
GROUP BY sample_name
