SELECT entity, entity_id, blocking_table, count(*) AS blocking_rows
FROM (
    SELECT 'map' AS entity, id_map AS entity_id, 'games' AS blocking_table FROM game_maps JOIN games ON map_id = id_map
    UNION ALL
    SELECT 'player', player_id, 'participants' FROM players JOIN participants USING (player_id)
    UNION ALL
    SELECT 'volunteer', id, 'participants'
    FROM volunteers JOIN players ON user_id = id JOIN participants USING (player_id)
    UNION ALL
    SELECT 'item', item_id, 'ux_responses' FROM ux_items JOIN ux_responses USING (item_id)
    UNION ALL
    SELECT 'instrument', instrument_id, 'ux_responses' FROM ux_items JOIN ux_responses USING (item_id)
    UNION ALL
    SELECT 'instrument', instrument_id, 'ux_answers' FROM ux_answers SEMI JOIN ux_items USING (instrument_id)
)
GROUP BY ALL
