-- uses: map_cell_counts
SELECT episode, map_code, celda, visitas
FROM map_cell_counts
JOIN game_maps ON id_map = map_id
QUALIFY row_number() OVER (PARTITION BY episode, map_code ORDER BY visitas DESC, cell_x, cell_y) = 1
