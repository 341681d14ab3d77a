SELECT 'volunteers' AS table_name, count(*) AS total_rows FROM volunteers
UNION ALL SELECT 'players', count(*) FROM players
UNION ALL SELECT 'game_maps', count(*) FROM game_maps
UNION ALL SELECT 'games', count(*) FROM games
UNION ALL SELECT 'participants', count(*) FROM participants
UNION ALL SELECT 'telemetry', count(*) FROM telemetry
UNION ALL SELECT 'ux_items', count(*) FROM ux_items
UNION ALL SELECT 'ux_answers', count(*) FROM ux_answers
UNION ALL SELECT 'ux_responses', count(*) FROM ux_responses
