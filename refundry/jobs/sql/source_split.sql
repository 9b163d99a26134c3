SELECT source_system, count(*) AS export_rows, count(refund_amount_raw) AS refund_rows,
       coalesce(sum(refund_amount_raw), 0)::DECIMAL(28,2) AS raw_value,
       count(refund_amount_norm) FILTER (is_kept) AS refund_rows_canonical,
       coalesce(sum(refund_amount_norm) FILTER (is_kept), 0)::DECIMAL(28,2) AS canonical_value
FROM export_lines
GROUP BY source_system
