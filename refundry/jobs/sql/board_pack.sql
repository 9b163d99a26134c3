SELECT raw_export_inr AS raw_total, canonical_inr AS canonical_total, canonical_refund_rows AS refund_count, quarters,
       canonical_inr::DOUBLE / nullif(quarters, 0) AS quarterly_average, latest_quarter, latest_quarter_value,
       grades.*, gw_over_cap, gw_over_cap_value, current_rate, avoidable_per_quarter, savings.*, verdict.*
FROM (SELECT * FROM quarterly_bridge WHERE quarter = 'TOTAL')
POSITIONAL JOIN (
    SELECT count(*) AS quarters, max(period) AS latest_quarter, arg_max(refund_value, period) AS latest_quarter_value
    FROM period_refunds
    WHERE grain = 'quarter' AND period <> 'unknown')
POSITIONAL JOIN (
    SELECT count(*) FILTER (exception_class = 'confirmed') AS confirmed,
           count(*) FILTER (exception_class = 'likely') AS likely,
           count(*) FILTER (exception_class = 'ambiguous') AS ambiguous, confirmed + likely + ambiguous AS flagged
    FROM exception_grades) grades
POSITIONAL JOIN catchall_metrics
POSITIONAL JOIN business_case
POSITIONAL JOIN (
    SELECT min(avoidable_replacement_cost_per_quarter_inr) AS avoidable_low,
           max(avoidable_replacement_cost_per_quarter_inr) AS avoidable_high
    FROM target_sensitivity
    WHERE basis <> 'FACT') savings
POSITIONAL JOIN (
    SELECT count(*) FILTER (passed) AS checks_passed, checks_passed = 26 AS reconciled FROM quality_checks) verdict
