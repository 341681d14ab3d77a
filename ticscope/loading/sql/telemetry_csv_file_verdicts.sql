-- uses: judged_lines
SELECT file_name,
       count(line_no) AS data_lines,
       count(*) FILTER (malformed) AS malformed_lines,
       count(*) FILTER (unloadable) AS unloadable_lines,
       min(line_no) FILTER (malformed OR unloadable) AS first_bad_line,
       CASE WHEN malformed_lines > 0 THEN 'malformed'
            WHEN unloadable_lines > 0 THEN 'invalid'
            ELSE 'accepted' END AS verdict
FROM (SELECT DISTINCT file_name FROM telemetry_csv)
LEFT JOIN judged_lines USING (file_name)
GROUP BY file_name
