SELECT game_id, player_id, tic, pos_x, pos_y
FROM telemetry
JOIN participants USING (participant_id)
QUALIFY row_number() OVER (PARTITION BY game_id, player_id, tic ORDER BY pos_x, pos_y) = 1
