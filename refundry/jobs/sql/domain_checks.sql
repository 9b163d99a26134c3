SELECT *, violations = 0 AS passed
FROM (
    SELECT 'amount_code_together', count(*),
           count(*) FILTER ((refund_amount_raw IS NULL) <> (refund_reason_code IS NULL))
    FROM kept_lines
    UNION ALL
    SELECT 'code_needs_refund', count(*), count(refund_reason_code) FILTER (NOT has_refund) FROM kept_lines
    UNION ALL
    SELECT 'code_in_list', count(*), count(*) FILTER (refund_reason_code NOT IN (
        'GW-OTHER', 'DOA-REPL', 'LOST-TRANSIT', 'DUP-PAYMENT', 'CANCEL', 'PRICE-ADJ', 'RETURN-QC-OK', 'WTY-BUYBACK'))
    FROM kept_lines
    UNION ALL
    SELECT 'divisor_fits_source', count(*), count(*) FILTER (
        source_system = 'legacy_fd' AND scale_divisor <> 100 OR source_system = 'helpdesk' AND scale_divisor <> 1)
    FROM kept_lines
    UNION ALL
    SELECT 'amount_positive', count(*), count(*) FILTER (refund_amount_norm <= 0) FROM refund_lines
    UNION ALL
    SELECT 'amount_plausible', count(*), count(*) FILTER (refund_amount_norm > 2 * retail_price_inr) FROM graded_refunds
    UNION ALL
    SELECT 'confirmed_consistent', count(*), count(*) FILTER (NOT (refund_amount_norm > 0 AND replacement_issued = 'Y'))
    FROM graded_refunds
    WHERE exception_class = 'confirmed'
) checks(check_name, examined, violations)
