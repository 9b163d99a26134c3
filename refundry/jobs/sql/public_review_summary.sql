WITH classes AS (
    SELECT sheet_id, map(list(review_class), list(labelled)) AS labels,
           min(format('existing={};reviewer={};both={}', predicted, labelled, agreed))
               FILTER (review_class = 'ambiguous') AS ambiguous_distribution
    FROM review_by_class
    GROUP BY sheet_id
)
SELECT sheet_id, m.reviewed AS sample_size, correct AS correct_count, incorrect AS incorrect_count,
       labels['ambiguous'] AS ambiguous_count,
       ((20000 * correct + m.reviewed) // (2 * m.reviewed)) / 10000 AS accuracy,
       ((20000 * incorrect + m.reviewed) // (2 * m.reviewed)) / 10000 AS error_rate,
       fp AS false_positive_count, fn AS false_negative_count, labels['confirmed'] AS confirmed_count,
       labels['likely'] AS likely_count, ambiguous_distribution, labels['not_confirmed'] AS not_confirmed_count,
       if(reviewer_kind = 'ai', 'ai_assistant', reviewer_kind) AS reviewer_type
FROM review_metrics m
JOIN classes USING (sheet_id)
JOIN reviewer_provenance USING (sheet_id)
