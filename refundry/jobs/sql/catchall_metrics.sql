WITH marked AS (
    SELECT ai_topic, refund_amount_norm AS amount, refund_reason_code = 'GW-OTHER' AS gw, gw AND amount > 500 AS above
    FROM read_tickets
    WHERE has_refund
)
SELECT count(*) FILTER (gw) AS gw_refunds,
       coalesce(sum(amount) FILTER (gw), 0)::DECIMAL(28,2) AS gw_value,
       100 * gw_value::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS gw_pct_of_total_value,
       500 AS cap,
       count(*) FILTER (above) AS gw_over_cap,
       coalesce(sum(amount) FILTER (above), 0)::DECIMAL(28,2) AS gw_over_cap_value,
       100 * gw_over_cap / nullif(gw_refunds, 0) AS gw_over_cap_pct_of_gw,
       100 * gw_over_cap_value::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS gw_over_cap_pct_of_total_value,
       count(*) FILTER (above AND ai_topic NOT IN ('goodwill', 'unknown')) AS over_cap_text_names_other_reason,
       count(*) FILTER (above AND ai_topic = 'goodwill') AS over_cap_text_says_goodwill,
       count(*) FILTER (above AND ai_topic = 'unknown') AS over_cap_text_uninformative
FROM marked
