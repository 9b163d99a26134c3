-- Every review sheet row with its hand-typed entries cleaned.
WITH cleaned AS (
    SELECT *, list_transform([existing_prediction, human_label, human_confidence, reviewer_type], lambda typed:
                  lower(regexp_replace(coalesce(typed, ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')))
                      AS entries
    FROM review_labels
)
SELECT *, entries[1] AS guess, entries[2] AS verdict, entries[3] AS sureness, entries[4] AS labeller,
       verdict IN ('confirmed', 'likely', 'ambiguous', 'not_confirmed') AS is_reviewed
FROM cleaned
