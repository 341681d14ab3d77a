SELECT 'players' AS table_name, player_id AS row_id, 'user_id' AS column_name, user_id AS missing_id
FROM players ANTI JOIN volunteers ON id = user_id
UNION ALL
SELECT 'ux_answers', answer_id, 'user_id', user_id FROM ux_answers ANTI JOIN volunteers ON id = user_id
UNION ALL
SELECT 'games', game_id, 'map_id', map_id FROM games ANTI JOIN game_maps ON id_map = map_id
UNION ALL
SELECT 'participants', participant_id, 'game_id', game_id FROM participants ANTI JOIN games USING (game_id)
UNION ALL
SELECT 'participants', participant_id, 'player_id', player_id FROM participants ANTI JOIN players USING (player_id)
UNION ALL
SELECT 'telemetry', tel_id, 'participant_id', participant_id
FROM telemetry ANTI JOIN participants USING (participant_id)
UNION ALL
SELECT 'ux_answers', answer_id, 'instrument_id', instrument_id FROM ux_answers ANTI JOIN ux_items USING (instrument_id)
UNION ALL
SELECT 'ux_responses', response_item_id, 'answer_id', answer_id FROM ux_responses ANTI JOIN ux_answers USING (answer_id)
UNION ALL
SELECT 'ux_responses', response_item_id, 'item_id', item_id FROM ux_responses ANTI JOIN ux_items USING (item_id)
