SELECT count(*) AS tickets, count(case_no) AS refunds, count(*) FILTER (case_no > 0) AS flagged,
       flagged / nullif(tickets, 0) AS flagged_share,
       2814.5 * (refunds / nullif(tickets, 0)) AS refunds_per_month,
       2814.5 * flagged_share AS cases_per_month,
       cases_per_month * 3 / 60 AS hours_per_month,
       hours_per_month * 165 AS cost_per_month_inr
FROM kept_lines
LEFT JOIN exception_grades USING (ticket_id)
WHERE quarter IN ('2025Q4', '2026Q1', '2026Q2')
