SELECT player_id,
       count(DISTINCT participant_id) AS participations,
       count(DISTINCT game_id) FILTER (map_id IS NOT NULL) AS games_played,
       count(DISTINCT map_id) AS maps_played,
       count(DISTINCT answer_id) AS sheets
FROM players
LEFT JOIN participants USING (player_id)
LEFT JOIN games USING (game_id)
LEFT JOIN ux_answers USING (user_id)
GROUP BY player_id
