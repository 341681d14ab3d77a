-- uses: loadable_staging, merge_refusals
SELECT player_name,
       episode,
       map_code,
       coalesce(status, 'merged') AS status,
       stored_player_id,
       stored_map_id,
       stored_player_id IS NULL AND player_name NOT IN (SELECT user_name FROM volunteers) AS new_user,
       samples
FROM (SELECT player_name, episode, map_code, count(*) AS samples FROM loadable_staging GROUP BY ALL)
LEFT JOIN merge_refusals USING (player_name)
LEFT JOIN (SELECT player_name, min(player_id) AS stored_player_id FROM players GROUP BY ALL) USING (player_name)
LEFT JOIN (SELECT episode, map_code, min(id_map) AS stored_map_id FROM game_maps GROUP BY ALL) USING (episode, map_code)
