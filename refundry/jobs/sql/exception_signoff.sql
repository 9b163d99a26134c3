SELECT g.ticket_id, exception_class, count(verdict) AS verdicts,
       count(*) FILTER (verdict IN ('confirmed', 'likely')) AS positive_verdicts,
       count(*) FILTER (labeller = 'independent') AS independent_verdicts,
       CASE WHEN verdicts = 0 THEN 'pending'
            WHEN bool_and(verdict IN ('confirmed', 'likely')) THEN 'upheld'
            WHEN bool_and(verdict = 'not_confirmed') THEN 'cleared'
            ELSE 'unresolved' END AS signoff,
       refund_amount_norm, repl_cost_inr
FROM graded_refunds g
LEFT JOIN review_entries r ON r.ticket_id = g.ticket_id AND is_reviewed AND labeller IN ('independent', 'author')
GROUP BY g.ticket_id, case_no, exception_class, refund_amount_norm, repl_cost_inr
HAVING case_no > 0 OR positive_verdicts > 0
