SELECT 'volunteers' AS table_name, id AS row_id, 'time_of_creation' AS column_name
FROM volunteers WHERE time_of_creation IS NULL
UNION ALL SELECT 'volunteers', id, 'consent_given' FROM volunteers WHERE consent_given IS NULL
UNION ALL SELECT 'games', game_id, 'state' FROM games WHERE state IS NULL
UNION ALL SELECT 'games', game_id, 'start_timestamp' FROM games WHERE start_timestamp IS NULL
UNION ALL SELECT 'participants', participant_id, 'join_time' FROM participants WHERE join_time IS NULL
UNION ALL SELECT 'telemetry', tel_id, 'pos_z' FROM telemetry WHERE pos_z IS NULL
UNION ALL SELECT 'ux_items', item_id, 'item_text' FROM ux_items WHERE item_text IS NULL
UNION ALL SELECT 'ux_answers', answer_id, 'ended' FROM ux_answers WHERE ended IS NULL
UNION ALL SELECT 'ux_responses', response_item_id, 'score' FROM ux_responses WHERE score IS NULL
