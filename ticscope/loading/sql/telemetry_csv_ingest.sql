-- uses: parsed_lines
SELECT * EXCLUDE (malformed)
FROM parsed_lines
QUALIFY NOT bool_or(malformed) OVER (PARTITION BY file_name)
