WITH figures AS (
    SELECT if(metric LIKE 'over_cap_text%', 'over_cap_text_signal', 'headline') AS section, metric,
           round(value::DECIMAL(38,10), 2)::DOUBLE AS value
    FROM (SELECT COLUMNS(* EXCLUDE (cap))::DOUBLE FROM catchall_metrics)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
), catchall AS (
    SELECT * FROM read_tickets WHERE has_refund AND refund_reason_code = 'GW-OTHER'
)
SELECT *, 'A prompt for review, not a finding. Topics are inferred from free text and may be wrong.' AS note
FROM (
    SELECT * FROM figures
    UNION ALL
    SELECT 'text_derived_category_all_gw_other', ai_topic, count(*) FROM catchall GROUP BY ai_topic
    UNION ALL
    SELECT 'text_derived_category_above_cap', ai_topic, count(*) FILTER (refund_amount_norm > 500)
    FROM catchall
    GROUP BY ai_topic
)
