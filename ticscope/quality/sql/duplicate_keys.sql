-- uses: unique_key_values
SELECT table_name, key_name, value_1, value_2, count(*) AS copies, min(row_id) AS first_row_id
FROM unique_key_values
GROUP BY ALL
HAVING copies > 1
