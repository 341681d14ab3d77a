-- uses: null_violations, check_violations, domain_violations
SELECT table_name, row_id, 'null' AS kind FROM null_violations
UNION ALL SELECT table_name, row_id, 'range' FROM check_violations
UNION ALL SELECT table_name, row_id, 'domain' FROM domain_violations
UNION ALL SELECT 'volunteers', id, 'consent' FROM volunteers WHERE consent_given IS NOT TRUE
