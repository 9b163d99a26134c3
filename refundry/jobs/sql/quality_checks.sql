SELECT check_name, check_group, passed, violations || ' of ' || examined || ' rows violate it' AS detail
FROM (
    SELECT 'key_checks' AS check_group, * FROM key_checks
    UNION ALL SELECT 'domain_checks', * FROM domain_checks
    UNION ALL SELECT 'reference_checks', * FROM reference_checks
)
UNION ALL
SELECT check_name, 'tie_out_checks', passed, left_value || if(passed, ' equals ', ' differs from ') || right_value
FROM tie_out_checks
