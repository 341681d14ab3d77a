-- uses: mapped_steps
SELECT map_id,
       player_id,
       cells,
       cells / extent AS coverage,
       rank() OVER (PARTITION BY map_id ORDER BY cells DESC) AS explorer_rank
FROM (SELECT map_id, player_id, count(DISTINCT (cell_x, cell_y)) AS cells FROM mapped_steps GROUP BY ALL)
JOIN (SELECT map_id, count(DISTINCT (cell_x, cell_y)) AS extent FROM mapped_steps GROUP BY ALL) USING (map_id)
