WITH lines AS (
    SELECT DISTINCT raw.* EXCLUDE (ticket_id, source_system, exported_at),
           refund_amount_norm::VARCHAR AS refund_amount_norm
    FROM ticket_export raw
    JOIN export_lines USING (export_seq)
), cells AS (
    SELECT * FROM lines UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (export_seq))))
)
SELECT if(dropped.source_system = kept.source_system, 'same_source', 'cross_source') AS pair_kind, a.field_name,
       count(*) AS pairs, count(*) FILTER (a.cell IS DISTINCT FROM b.cell) AS differing
FROM dropped_duplicates dropped
JOIN kept_lines kept ON kept.ticket_id = dropped.ticket_id
JOIN cells a ON a.export_seq = dropped.export_seq
LEFT JOIN cells b ON b.export_seq = kept.export_seq AND b.field_name = a.field_name
GROUP BY ALL
