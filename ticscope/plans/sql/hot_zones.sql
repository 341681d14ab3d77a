-- uses: map_cell_counts
WITH RECURSIVE hot AS (
    SELECT map_id, cell_x, cell_y, visitas
    FROM map_cell_counts
    QUALIFY visitas > avg(visitas) OVER (PARTITION BY map_id)
), reach AS (
    SELECT *, cell_x AS other_x, cell_y AS other_y, visitas AS other_visitas FROM hot
    UNION
    SELECT reach.map_id, reach.cell_x, reach.cell_y, reach.visitas, hot.cell_x, hot.cell_y, hot.visitas
    FROM reach
    JOIN hot ON hot.map_id = reach.map_id AND abs(hot.cell_x::BIGINT - other_x) + abs(hot.cell_y::BIGINT - other_y) = 1
)
SELECT map_id,
       cell_x,
       cell_y,
       visitas,
       min(other_x) AS zone_x,
       first(other_y ORDER BY other_x, other_y) AS zone_y,
       count(*) AS zone_cells,
       sum(other_visitas)::BIGINT AS zone_visitas
FROM reach
GROUP BY ALL
