-- uses: cell_visits
WITH RECURSIVE passages AS (
    SELECT map_id, from_x, from_y, cell_x, cell_y, list_sort(list(tics))[(count(*) + 1) // 2] AS cost
    FROM (SELECT *, tic::BIGINT - lag(tic) OVER (PARTITION BY participant_id ORDER BY place) AS tics FROM cell_visits)
    WHERE abs(cell_x::BIGINT - from_x) <= 1 AND abs(cell_y::BIGINT - from_y) <= 1
    GROUP BY map_id, from_x, from_y, cell_x, cell_y
), cells AS (
    SELECT map_id, cell_x, cell_y, count(*) FILTER (place = 1) AS starts FROM cell_visits GROUP BY ALL
), best (map_id, cell_x, cell_y, travel_tics) USING KEY (map_id, cell_x, cell_y) AS (
    (SELECT map_id, cell_x, cell_y, 0::BIGINT
     FROM cells
     QUALIFY row_number() OVER (PARTITION BY map_id ORDER BY starts DESC, cell_x, cell_y) = 1)
    UNION ALL
    (SELECT onward.map_id, onward.cell_x, onward.cell_y, min(best.travel_tics + cost)
     FROM best
     JOIN passages AS onward ON (onward.map_id, from_x, from_y) = (best.map_id, best.cell_x, best.cell_y)
     LEFT JOIN recurring.best AS known
         ON (known.map_id, known.cell_x, known.cell_y) = (onward.map_id, onward.cell_x, onward.cell_y)
     WHERE known.travel_tics IS NULL OR best.travel_tics + cost < known.travel_tics
     GROUP BY ALL)
)
SELECT map_id, cell_x, cell_y, travel_tics FROM cells LEFT JOIN best USING (map_id, cell_x, cell_y)
