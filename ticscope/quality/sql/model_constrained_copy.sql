-- uses: invalid_rows, unique_key_values, model_row_counts
WITH refused AS (
    SELECT table_name, row_id, 'invalid' AS refusal FROM invalid_rows
    UNION
    SELECT table_name, row_id, 'duplicate'
    FROM unique_key_values
    ANTI JOIN invalid_rows USING (table_name, row_id)
    QUALIFY row_id > min(row_id) OVER (PARTITION BY table_name, key_name, value_1, value_2)
), kept_volunteers AS (
    SELECT id FROM volunteers ANTI JOIN refused ON table_name = 'volunteers' AND row_id = id
), kept_maps AS (
    SELECT id_map FROM game_maps ANTI JOIN refused ON table_name = 'game_maps' AND row_id = id_map
), kept_items AS (
    SELECT item_id, instrument_id FROM ux_items ANTI JOIN refused ON table_name = 'ux_items' AND row_id = item_id
), kept_players AS (
    SELECT player_id FROM players ANTI JOIN refused ON table_name = 'players' AND row_id = player_id
    WHERE user_id IN (FROM kept_volunteers)
), kept_games AS (
    SELECT game_id FROM games ANTI JOIN refused ON table_name = 'games' AND row_id = game_id
    WHERE map_id IN (FROM kept_maps)
), kept_participants AS (
    SELECT participant_id FROM participants ANTI JOIN refused ON table_name = 'participants' AND row_id = participant_id
    WHERE game_id IN (FROM kept_games) AND player_id IN (FROM kept_players)
), kept_samples AS (
    SELECT tel_id FROM telemetry ANTI JOIN refused ON table_name = 'telemetry' AND row_id = tel_id
    WHERE participant_id IN (FROM kept_participants)
), kept_answers AS (
    SELECT answer_id FROM ux_answers ANTI JOIN refused ON table_name = 'ux_answers' AND row_id = answer_id
    WHERE user_id IN (FROM kept_volunteers) AND instrument_id IN (SELECT instrument_id FROM kept_items)
), kept_responses AS (
    SELECT response_item_id FROM ux_responses
    ANTI JOIN refused ON table_name = 'ux_responses' AND row_id = response_item_id
    WHERE answer_id IN (FROM kept_answers) AND item_id IN (SELECT item_id FROM kept_items)
), kept_counts AS (
    SELECT 'volunteers' AS table_name, count(*) AS kept FROM kept_volunteers
    UNION ALL SELECT 'players', count(*) FROM kept_players
    UNION ALL SELECT 'game_maps', count(*) FROM kept_maps
    UNION ALL SELECT 'games', count(*) FROM kept_games
    UNION ALL SELECT 'participants', count(*) FROM kept_participants
    UNION ALL SELECT 'telemetry', count(*) FROM kept_samples
    UNION ALL SELECT 'ux_items', count(*) FROM kept_items
    UNION ALL SELECT 'ux_answers', count(*) FROM kept_answers
    UNION ALL SELECT 'ux_responses', count(*) FROM kept_responses
)
SELECT table_name,
       total_rows AS rows_in,
       count(*) FILTER (refusal = 'invalid') AS invalid,
       count(*) FILTER (refusal = 'duplicate') AS duplicate,
       total_rows - count(refusal) - kept AS orphaned,
       kept
FROM model_row_counts
JOIN kept_counts USING (table_name)
LEFT JOIN refused USING (table_name)
GROUP BY table_name, total_rows, kept
