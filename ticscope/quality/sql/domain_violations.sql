SELECT 'volunteers' AS table_name, id AS row_id, 'user_genre' AS column_name, user_genre AS bad_value
FROM volunteers WHERE user_genre NOT IN ('male', 'female', 'non_binary', 'prefer_not_to_say')
UNION ALL
SELECT 'volunteers', id, 'user_level_of_exp', user_level_of_exp
FROM volunteers WHERE user_level_of_exp NOT IN ('beginner', 'intermediate', 'advanced', 'expert')
UNION ALL
SELECT 'games', game_id, 'state', state FROM games WHERE state NOT IN ('active', 'finished', 'abandoned')
UNION ALL
SELECT 'ux_items', item_id, 'instrument_name', instrument_name FROM ux_items WHERE length(instrument_name) > 64
UNION ALL
SELECT 'ux_items', item_id, 'subscale', subscale FROM ux_items WHERE length(subscale) > 64
