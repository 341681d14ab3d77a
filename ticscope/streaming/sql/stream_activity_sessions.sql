WITH paused AS (
    SELECT player_id,
           game_id,
           registered_at,
           registered_at - lag(registered_at) OVER (PARTITION BY player_id ORDER BY registered_at) AS pause
    FROM telemetry
    JOIN participants USING (participant_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 30 MINUTES)
               OVER (PARTITION BY player_id ORDER BY registered_at) AS sitting
    FROM paused
)
SELECT player_id,
       min(registered_at) AS first_at,
       max(registered_at) AS last_at,
       count(*) AS samples,
       count(DISTINCT game_id) AS games_played
FROM numbered
GROUP BY player_id, sitting
