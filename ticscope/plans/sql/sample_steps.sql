SELECT *,
       floor(pos_x / 250)::INT AS cell_x,
       floor(pos_y / 250)::INT AS cell_y,
       floor(px / 250)::INT AS from_x,
       floor(py / 250)::INT AS from_y,
       sqrt((pos_x - px) * (pos_x - px) + (pos_y - py) * (pos_y - py)) AS step
FROM (
    SELECT *,
           row_number() OVER along AS place,
           lag(pos_x) OVER along AS px,
           lag(pos_y) OVER along AS py,
           lag(salud) OVER along AS previous_health,
           tic::BIGINT - lag(tic) OVER along AS elapsed
    FROM telemetry
    WINDOW along AS (PARTITION BY participant_id ORDER BY tic, pos_x, pos_y, tel_id)
)
