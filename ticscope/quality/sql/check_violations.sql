SELECT 'game_maps' AS table_name, id_map AS row_id, 'episode' AS rule_name FROM game_maps WHERE episode < 1
UNION ALL SELECT 'game_maps', id_map, 'wide' FROM game_maps WHERE wide < 1
UNION ALL SELECT 'game_maps', id_map, 'length' FROM game_maps WHERE length < 1
UNION ALL SELECT 'games', game_id, 'end_timestamp' FROM games WHERE end_timestamp <= start_timestamp
UNION ALL SELECT 'telemetry', tel_id, 'tic' FROM telemetry WHERE tic < 1
UNION ALL SELECT 'telemetry', tel_id, 'angulo' FROM telemetry WHERE isnan(angulo) OR angulo < 0 OR angulo >= 360
UNION ALL SELECT 'telemetry', tel_id, 'salud' FROM telemetry WHERE salud NOT BETWEEN 0 AND 200
UNION ALL SELECT 'telemetry', tel_id, 'armadura' FROM telemetry WHERE armadura NOT BETWEEN 0 AND 200
UNION ALL SELECT 'telemetry', tel_id, 'municion' FROM telemetry WHERE municion NOT BETWEEN 0 AND 999
UNION ALL SELECT 'ux_items', item_id, 'item_pos' FROM ux_items WHERE item_pos < 1
UNION ALL SELECT 'ux_items', item_id, 'scale_min' FROM ux_items WHERE scale_min >= scale_max
