WITH earlier AS (
    SELECT *
    FROM export_lines
    WHERE exported_at < '2025-10-01'
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY source_system = 'helpdesk' DESC, export_seq) = 1
), figures(month, kind, amount) AS (
    SELECT month, 'reported', refund_amount_norm FROM earlier WHERE has_refund
    UNION ALL SELECT month, 'current', refund_amount_norm FROM refund_lines
    UNION ALL SELECT month, 'late', refund_amount_norm FROM refund_lines ANTI JOIN earlier USING (ticket_id)
)
SELECT month,
       count(*) FILTER (kind = 'reported') AS reported_count,
       sum(if(kind = 'reported', amount, 0))::DECIMAL(28,2) AS reported_value,
       count(*) FILTER (kind = 'current') AS current_count,
       sum(if(kind = 'current', amount, 0))::DECIMAL(28,2) AS current_value,
       count(*) FILTER (kind = 'late') AS late_count,
       sum(if(kind = 'late', amount, 0))::DECIMAL(28,2) AS late_value,
       (current_value - reported_value - late_value)::DECIMAL(28,2) AS revised_value
FROM figures
WHERE month <= '2025-09'
GROUP BY month
