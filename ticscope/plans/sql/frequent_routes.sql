-- uses: cell_visits
WITH trails AS (
    SELECT map_id,
           participant_id,
           count(DISTINCT participant_id) OVER (PARTITION BY map_id) AS walkers,
           list('(' || cell_x || ',' || cell_y || ')')
               OVER (PARTITION BY participant_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS trail
    FROM cell_visits
)
SELECT map_id, array_to_string(trail[:cells], '>') AS route, cells, count(DISTINCT participant_id) AS support
FROM (SELECT *, unnest([3, 4, 5]) AS cells FROM trails)
WHERE len(trail) >= cells
GROUP BY map_id, route, cells, walkers
HAVING support >= 2 AND support * 20 >= walkers
