WITH standard(guess, verdict, advice) AS (
    VALUES ('confirmed', 'likely', 'Ask the warehouse whether a unit really left before lowering the grade.'),
           ('likely', 'confirmed', 'Have the replacement flag on the ticket corrected; the grade will follow.'),
           ('likely', 'ambiguous',
               'A cue may have fired on harmless wording. Collect the note for the next rule review.'),
           ('ambiguous', 'not_confirmed', 'No figure changes, as ambiguous cases carry no cost. Close the case.'),
           ('not_confirmed', 'confirmed',
               'A double remedy slipped through. Find out where its replacement was recorded.'),
           ('not_confirmed', 'likely', 'The rulebook lacks this wording. Propose a cue and backtest it.'),
           ('not_confirmed', 'ambiguous',
               'Look through the order''s other tickets and the note for the hint that was missed.')
)
SELECT s.review_line, s.sheet_id, s.ticket_id, s.existing_prediction, s.human_label,
       s.reasoning AS reason_for_disagreement, s.evidence_basis AS evidence, advice IS NOT NULL AS has_specific_advice,
       coalesce(advice, 'No standard advice fits. Please review this case by hand.') AS recommended_resolution
FROM review_scoring s
JOIN review_entries USING (review_line)
LEFT JOIN standard USING (guess, verdict)
WHERE s.correct = 'No'
