WITH answers AS (
    SELECT sample_name, unnest(['class', 'topic']) AS task, unnest([reviewer_exception_class, reviewer_topic]) AS truth,
           unnest([predicted_class, predicted_topic]) AS earlier, unnest([exception_class, ai_topic]) AS today
    FROM sample_labels
    JOIN graded_refunds USING (ticket_id)
)
SELECT sample_name, task, count(*) AS labelled, count(*) FILTER (earlier = truth) AS old_right,
       count(*) FILTER (today = truth) AS new_right,
       count(*) FILTER (today = truth AND earlier IS DISTINCT FROM truth) AS repaired,
       count(*) FILTER (earlier = truth AND today <> truth) AS broken
FROM answers
WHERE truth IS NOT NULL
GROUP BY sample_name, task
