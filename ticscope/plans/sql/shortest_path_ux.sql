-- uses: walked_paths, player_responses
WITH winners AS (
    SELECT episode, player_id, round(sum(dist)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS trayectoria_total
    FROM walked_paths
    JOIN games USING (game_id)
    JOIN game_maps ON id_map = map_id
    GROUP BY episode, player_id, player_name
    QUALIFY row_number() OVER (PARTITION BY episode ORDER BY sum(dist), player_name, player_id) = 1
)
SELECT episode,
       player_name,
       trayectoria_total,
       (sign(sum(score)) * ((200 * abs(sum(score)) + count(score)) // (2 * count(score))))::DOUBLE / 100 AS ux_promedio
FROM winners
JOIN player_responses USING (player_id)
GROUP BY ALL
