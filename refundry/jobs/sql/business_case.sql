SELECT count(*) AS refund_tickets,
       count(*) FILTER (case_no = 1) AS confirmed_tickets,
       refund_tickets / 3 AS refund_tickets_per_quarter,
       coalesce(sum(refund_amount_norm), 0)::DOUBLE / 3 AS refund_value_per_quarter,
       confirmed_tickets / nullif(refund_tickets, 0) AS current_rate,
       0.01::DOUBLE AS target_rate,
       coalesce(sum(repl_cost_inr) FILTER (case_no = 1), 0)::DOUBLE / 3 AS confirmed_replacement_cost_per_quarter,
       confirmed_replacement_cost_per_quarter * (1 - target_rate / nullif(current_rate, 0)) AS avoidable_per_quarter,
       coalesce(sum(repl_cost_inr) FILTER (case_no = 3), 0)::DOUBLE / 3 AS likely_cost_per_quarter,
       avg(repl_cost_inr::DOUBLE) FILTER (case_no = 1) AS avg_replacement_cost_confirmed
FROM graded_refunds
WHERE quarter IN ('2025Q4', '2026Q1', '2026Q2')
