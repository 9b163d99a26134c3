WITH assumed AS (
    SELECT *, unnest(['Residual 5%', 'Residual 3%', 'Residual 2%', 'Residual 1% (illustrative target)', 'Residual 0%'])
                  AS scenario,
           unnest([0.05, 0.03, 0.02, 0.01, 0]::DOUBLE[]) AS rate
    FROM business_case
), scenarios AS (
    SELECT 'Current (observed)' AS scenario, 'FACT' AS basis, current_rate AS residual_rate,
           confirmed_tickets / 3 AS confirmed_tickets_per_quarter, 0::DOUBLE AS avoided_tickets_per_quarter,
           0::DOUBLE AS avoidable_replacement_cost_per_quarter_inr, refund_value_per_quarter
    FROM business_case
    UNION ALL
    SELECT scenario, 'PLANNING ASSUMPTION', rate, refund_tickets_per_quarter * reached,
           refund_tickets_per_quarter * (current_rate - reached),
           confirmed_replacement_cost_per_quarter * (1 - reached / nullif(current_rate, 0)), refund_value_per_quarter
    FROM (SELECT *, CASE WHEN current_rate IS NOT NULL THEN least(rate, current_rate) END AS reached FROM assumed)
)
SELECT * EXCLUDE (refund_value_per_quarter),
       100 * avoidable_replacement_cost_per_quarter_inr / nullif(refund_value_per_quarter, 0)
           AS pct_of_quarterly_refund_value
FROM scenarios
