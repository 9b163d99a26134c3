SELECT raw_export_inr AS raw_total, canonical_inr AS canonical_total, canonical_refund_rows AS refund_count,
       bridge_check_inr, quarters, canonical_inr::DOUBLE / nullif(quarters, 0) AS quarterly_average, latest_quarter,
       latest_quarter_value, catchall.refund_count AS gw_refunds, catchall.refund_value AS gw_value,
       catchall.pct_of_value AS gw_pct_of_value, teams, outliers,
       avoidable_replacement_cost_per_quarter_inr AS avoidable_at_target
FROM (SELECT * FROM quarterly_bridge WHERE quarter = 'TOTAL')
POSITIONAL JOIN (
    SELECT count(*) AS quarters, max(quarter) AS latest_quarter, arg_max(canonical_inr, quarter) AS latest_quarter_value
    FROM quarterly_bridge
    WHERE quarter NOT IN ('TOTAL', 'unknown'))
POSITIONAL JOIN (SELECT * FROM reason_summary WHERE refund_reason_code = 'GW-OTHER') catchall
POSITIONAL JOIN (
    SELECT count(DISTINCT team) AS teams, count(*) FILTER (outside_normal_range_for_team) AS outliers FROM agent_totals)
POSITIONAL JOIN (SELECT * FROM target_sensitivity WHERE scenario = 'Residual 1% (illustrative target)')
