-- uses: judged_lines
WITH around AS (
    SELECT *,
           list(tic) OVER (sequence ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS earlier,
           list(tic) OVER (sequence ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS coming
    FROM judged_lines
    WHERE NOT malformed AND NOT unloadable
    WINDOW sequence AS (PARTITION BY file_name, player_name, episode, map_code ORDER BY line_no)
),
numbered AS (
    SELECT *, count(*) FILTER (
        earlier IS NULL
        OR tic < earlier[-1] AND len(coming) = 5 AND coming = list_sort(coming) AND list_max(coming) < list_max(earlier)
    ) OVER (PARTITION BY file_name, player_name, episode, map_code ORDER BY line_no) AS run_no
    FROM around
),
walked AS (
    SELECT *, sqrt((pos_x - lag(pos_x) OVER run) ** 2 + (pos_y - lag(pos_y) OVER run) ** 2) AS step
    FROM numbered
    WINDOW run AS (PARTITION BY file_name, player_name, episode, map_code, run_no ORDER BY tic, pos_x, pos_y)
)
SELECT file_name, player_name, episode, map_code, min(line_no) AS first_line, run_no, count(*) AS samples,
       max(tic)::BIGINT - min(tic) AS tics, coalesce(sum(step), 0) AS dist
FROM walked
GROUP BY file_name, player_name, episode, map_code, run_no
