WITH counts AS (
    SELECT month, coalesce(agent_team, 'unknown') AS agent_team, count(*) AS n,
           count(*) FILTER (exception_class = 'confirmed') AS k,
           count(*) FILTER (exception_class = 'likely') AS likely,
           count(*) FILTER (exception_class = 'ambiguous') AS ambiguous,
           coalesce(sum(repl_cost_inr) FILTER (exception_class = 'confirmed'), 0)::DECIMAL(28,2) AS confirmed_cost_inr,
           coalesce(sum(repl_cost_inr) FILTER (exception_class = 'likely'), 0)::DECIMAL(28,2) AS likely_cost_inr,
           1.96 * sqrt(k * (n - k) / n + 0.9604) AS margin
    FROM graded_refunds
    GROUP BY 1, 2
)
SELECT month, agent_team, n AS refunds, k AS confirmed, likely, ambiguous, k / n AS confirmed_rate,
       if(k = 0, 0, (k + 1.9208 - margin) / (n + 3.8416)) AS ci_low,
       if(k = n, 1, (k + 1.9208 + margin) / (n + 3.8416)) AS ci_high,
       confirmed_cost_inr, likely_cost_inr
FROM counts
