SELECT sheet_id, count(*) AS reviewed, count(*) FILTER (labeller = 'independent') AS independent_rows,
       count(*) FILTER (labeller = 'author') AS author_rows, count(*) FILTER (labeller = 'ai_assistant') AS ai_rows,
       count(*) FILTER (labeller NOT IN ('independent', 'author', 'ai_assistant')) AS untyped_rows,
       independent_rows + author_rows AS human_rows,
       CASE WHEN ai_rows = reviewed THEN 'ai' WHEN human_rows = reviewed THEN 'human' ELSE 'mixed' END AS reviewer_kind,
       reviewed >= 40 AND independent_rows = reviewed AS independent_complete
FROM review_entries
WHERE is_reviewed
GROUP BY sheet_id
