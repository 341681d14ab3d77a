-- uses: mapped_steps
SELECT count(*) AS "count", avg(salud) AS "avg"
FROM mapped_steps
WHERE cell_x = 0 AND cell_y = -2 AND map_id IN (SELECT id_map FROM game_maps WHERE map_code = 'E3M2')
