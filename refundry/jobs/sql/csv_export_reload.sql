SELECT CASE WHEN COLUMNS(* EXCLUDE (export_seq, exported_at))
       NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN COLUMNS(* EXCLUDE (export_seq, exported_at)) END,
       export_seq
FROM ticket_export
