WITH gains AS (
    SELECT participant_id, floor(pos_x / 250)::INTEGER AS cell_x, floor(pos_y / 250)::INTEGER AS cell_y,
           [{supply: 'health', gain: salud::BIGINT - lag(salud) OVER path},
            {supply: 'armour', gain: armadura::BIGINT - lag(armadura) OVER path},
            {supply: 'ammunition', gain: municion::BIGINT - lag(municion) OVER path}] AS changes
    FROM telemetry
    WHERE (salud BETWEEN 0 AND 200 AND armadura BETWEEN 0 AND 200 AND municion BETWEEN 0 AND 999) IS NOT FALSE
    WINDOW path AS (PARTITION BY participant_id ORDER BY tic, pos_x, pos_y, tel_id)
    QUALIFY tic::BIGINT - lag(tic) OVER path BETWEEN 1 AND 70 AND lag(salud) OVER path IS DISTINCT FROM 0
)
SELECT map_id, cell_x, cell_y, supply, count(*) AS pickups, count(DISTINCT participant_id) AS collectors,
       sum(gain)::BIGINT AS gained
FROM (SELECT participant_id, cell_x, cell_y, unnest(changes, recursive := true) FROM gains)
JOIN participants USING (participant_id)
JOIN games USING (game_id)
WHERE gain > 0
GROUP BY ALL
