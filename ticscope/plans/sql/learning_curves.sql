WITH attempts AS (
    SELECT participant_id, map_id, state,
           row_number() OVER (PARTITION BY player_id, map_id ORDER BY join_time, participant_id) AS attempt
    FROM participants JOIN games USING (game_id)
    WHERE join_time IS NOT NULL
),
outcomes AS (
    SELECT participant_id, max(tic)::BIGINT - min(tic) AS tics, bool_or(salud = 0) AS died FROM telemetry GROUP BY ALL
)
SELECT map_id, (2 ** floor(log2(attempt)))::BIGINT AS from_attempt, count(*) AS sessions,
       avg(tics) / 35 AS mean_seconds,
       count(*) FILTER (died) / count(*) AS died_share,
       count(*) FILTER (state = 'abandoned') / count(*) AS abandoned_share
FROM attempts JOIN outcomes USING (participant_id)
GROUP BY ALL
