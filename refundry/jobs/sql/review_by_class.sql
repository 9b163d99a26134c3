SELECT sheet_id, review_class, count(*) FILTER (guess = review_class) AS predicted,
       count(*) FILTER (verdict = review_class) AS labelled,
       count(*) FILTER (guess = review_class AND verdict = review_class) AS agreed
FROM (SELECT *, unnest(['confirmed', 'likely', 'ambiguous', 'not_confirmed']) AS review_class FROM review_entries)
WHERE is_reviewed
GROUP BY sheet_id, review_class
