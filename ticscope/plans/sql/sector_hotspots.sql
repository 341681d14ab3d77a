-- uses: map_cell_counts
SELECT episode, map_code, celda, sum(visitas)::BIGINT AS visitas
FROM map_cell_counts
JOIN game_maps ON id_map = map_id
GROUP BY ALL
