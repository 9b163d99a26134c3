WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY month, agent_id, agent_name, team, tier, site, has_refund, refund_reason_code)
           AS uses
    FROM assigned_tickets
)
SELECT month, agent_id, agent_name, team, tier, site,
       count(*) FILTER (is_attended) AS resolved_ticket_count,
       count(*) FILTER (has_refund) AS refund_count,
       coalesce(sum(refund_amount_norm), 0)::DECIMAL(28,2) AS refund_value,
       count(*) FILTER (has_refund AND is_attended) AS refund_count_attended,
       first(refund_reason_code ORDER BY uses DESC, refund_reason_code)
           FILTER (has_refund AND refund_reason_code IS NOT NULL) AS top_reason_code,
       refund_count_attended / nullif(resolved_ticket_count, 0) AS refund_rate,
       refund_value::DOUBLE / nullif(resolved_ticket_count, 0) AS refund_value_per_resolved_ticket,
       refund_value::DOUBLE / nullif(refund_count, 0) AS average_refund
FROM counted
GROUP BY month, agent_id, agent_name, team, tier, site
