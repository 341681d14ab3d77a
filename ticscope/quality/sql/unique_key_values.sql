SELECT 'volunteers' AS table_name, 'user_name' AS key_name, user_name AS value_1, NULL::VARCHAR AS value_2, id AS row_id
FROM volunteers
UNION ALL SELECT 'players', 'user_id', user_id, NULL, player_id FROM players
UNION ALL SELECT 'players', 'player_name', player_name, NULL, player_id FROM players
UNION ALL SELECT 'game_maps', 'episode,map_code', episode::VARCHAR, map_code, id_map
FROM game_maps WHERE map_code IS NOT NULL
UNION ALL SELECT 'participants', 'game_id,player_id', game_id, player_id, participant_id FROM participants
UNION ALL SELECT 'ux_items', 'instrument_id,item_pos', instrument_id, item_pos::VARCHAR, item_id FROM ux_items
UNION ALL SELECT 'ux_answers', 'user_id,instrument_id', user_id, instrument_id, answer_id FROM ux_answers
UNION ALL SELECT 'ux_responses', 'answer_id,item_id', answer_id, item_id, response_item_id FROM ux_responses
