SELECT review_line, sheet_id,
       coalesce(COLUMNS(['ticket_id', 'existing_prediction', 'human_label', 'human_confidence', 'evidence_basis',
                         'evidence_source', 'reasoning', 'policy_reference']), ''),
       CASE verdict WHEN '' THEN '' WHEN guess THEN 'Yes' ELSE 'No' END AS correct,
       coalesce(review_notes, '') AS review_notes, coalesce(reviewer_type, '') AS reviewer_type
FROM review_entries
