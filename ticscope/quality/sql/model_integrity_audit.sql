-- uses: invalid_rows, unique_key_values, orphan_rows, model_row_counts
WITH found AS (
    SELECT * FROM invalid_rows
    UNION ALL
    SELECT table_name, row_id, 'orphan' FROM orphan_rows
    UNION ALL
    SELECT table_name, row_id, 'duplicate'
    FROM unique_key_values
    QUALIFY count(*) OVER (PARTITION BY table_name, key_name, value_1, value_2) > 1
)
SELECT table_name,
       total_rows,
       count(DISTINCT row_id) FILTER (kind = 'null') AS null_rows,
       count(DISTINCT row_id) FILTER (kind = 'range') AS check_rows,
       count(DISTINCT row_id) FILTER (kind = 'consent') AS consent_rows,
       count(DISTINCT row_id) FILTER (kind = 'domain') AS domain_rows,
       count(DISTINCT row_id) FILTER (kind = 'duplicate') AS duplicate_rows,
       count(DISTINCT row_id) FILTER (kind = 'orphan') AS orphaned_rows,
       count(DISTINCT row_id) AS bad_rows,
       bad_rows = 0 AS passed
FROM model_row_counts
LEFT JOIN found USING (table_name)
GROUP BY table_name, total_rows
