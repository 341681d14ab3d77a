-- uses: mapped_steps
SELECT map_id, cell_x, cell_y, '(' || cell_x || ',' || cell_y || ')' AS celda, count(*) AS visitas
FROM mapped_steps
GROUP BY ALL
