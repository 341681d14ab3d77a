-- uses: parsed_lines, telemetry_csv_file_verdicts
WITH stepped AS (
    SELECT player_name,
           episode,
           map_code,
           tic,
           sqrt((pos_x - lag(pos_x) OVER along) ** 2 + (pos_y - lag(pos_y) OVER along) ** 2) AS step
    FROM parsed_lines
    WHERE file_name IN (SELECT file_name FROM telemetry_csv_file_verdicts WHERE verdict = 'accepted')
    WINDOW along AS (PARTITION BY player_name, episode, map_code ORDER BY tic, pos_x, pos_y)
), played AS (
    SELECT player_name, count(*) AS samples, sum(step) AS dist, max(tic) - min(tic) AS tics
    FROM stepped
    GROUP BY player_name, episode, map_code
), answered AS (
    SELECT user_name AS player_name, first(score ORDER BY submitted_at NULLS LAST, score) AS score
    FROM ux_score_feed
    SEMI JOIN ux_items USING (instrument_name, item_pos)
    WHERE instrument_name = 'NEEDS9' AND score IS NOT NULL
    GROUP BY user_name, item_pos
)
SELECT player_name,
       count(*) AS sessions,
       sum(samples)::BIGINT AS samples,
       coalesce(sum(dist), 0) AS distancia_total,
       sum(tics)::BIGINT AS tics_totales,
       coalesce(any_value(scores), 0) AS responses,
       any_value(mean_score) AS ux_promedio
FROM played
LEFT JOIN (
    SELECT player_name, count(*) AS scores, avg(score) AS mean_score FROM answered GROUP BY ALL
) USING (player_name)
GROUP BY player_name
