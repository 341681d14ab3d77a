-- uses: trajectory_store
SELECT map_id,
       floor(end_x / 250)::INT AS cell_x,
       floor(end_y / 250)::INT AS cell_y,
       count(*) AS endings,
       count(*) FILTER (state = 'abandoned') AS abandoned,
       abandoned / endings AS abandoned_share
FROM trajectory_store
JOIN participants USING (participant_id)
JOIN games USING (game_id)
WHERE state IN ('finished', 'abandoned')
GROUP BY map_id, cell_x, cell_y
