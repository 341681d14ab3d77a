SELECT map_id, next_map_id, count(*) AS sessions, count(DISTINCT player_id) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY map_id) AS share
FROM (
    SELECT player_id, map_id,
           lead(map_id) OVER (PARTITION BY player_id ORDER BY join_time, participant_id) AS next_map_id
    FROM participants JOIN games USING (game_id)
    WHERE join_time IS NOT NULL
)
GROUP BY map_id, next_map_id
