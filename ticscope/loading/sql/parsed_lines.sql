WITH split AS (
    SELECT file_name,
           line_no,
           line_text,
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw,
           list_transform(raw, lambda field:
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END) AS f
    FROM telemetry_csv
    WHERE line_no <> 1
)
SELECT file_name,
       line_no,
       f[1] AS player_name,
       try_cast(f[2] AS INT) AS episode,
       f[3] AS map_code,
       f[4] AS celda_250,
       try_cast(f[5] AS INT) AS tic,
       try_cast(f[6] AS DOUBLE) AS pos_x,
       try_cast(f[7] AS DOUBLE) AS pos_y,
       try_cast(f[8] AS DOUBLE) AS pos_z,
       try_cast(f[9] AS DOUBLE) AS angulo,
       try_cast(f[10] AS DOUBLE) AS momentum_x,
       try_cast(f[11] AS DOUBLE) AS momentum_y,
       try_cast(f[12] AS DOUBLE) AS momentum_z,
       try_cast(f[13] AS DOUBLE) AS fov,
       try_cast(f[14] AS INT) AS salud,
       try_cast(f[15] AS INT) AS armadura,
       try_cast(f[16] AS INT) AS municion,
       len(raw) <> 16
           OR array_to_string(raw, ',') <> line_text
           OR len(list_filter([f[2], f[5], f[14], f[15], f[16]], lambda text:
               text IS NOT NULL
               AND NOT (regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS INT) IS NOT NULL))) > 0
           OR len(list_filter(f[6:13], lambda text:
               NOT regexp_full_match(text, '(?i) *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|infinity) *')
           )) > 0 AS malformed
FROM split
