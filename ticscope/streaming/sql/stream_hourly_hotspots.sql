-- uses: mapped_steps
SELECT window_start,
       map_id,
       (sum(visitas) OVER (PARTITION BY window_start, map_id))::BIGINT AS samples,
       cell_x,
       cell_y,
       visitas
FROM (
    SELECT date_trunc('hour', registered_at) AS window_start, map_id, cell_x, cell_y, count(*) AS visitas
    FROM mapped_steps
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY window_start, map_id ORDER BY visitas DESC, cell_x, cell_y) = 1
