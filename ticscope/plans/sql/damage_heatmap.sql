WITH readings AS (
    SELECT *, lag(salud) OVER (PARTITION BY participant_id ORDER BY tic, pos_x, pos_y, tel_id) AS health_before
    FROM telemetry
    WHERE salud BETWEEN 0 AND 200
)
SELECT map_id,
       floor(pos_x / 250)::INT AS cell_x,
       floor(pos_y / 250)::INT AS cell_y,
       count(*) AS samples,
       sum(if(health_before > salud, health_before - salud, 0))::BIGINT AS damage,
       count(*) FILTER (salud = 0 AND health_before > 0) AS deaths,
       avg(salud) AS mean_health
FROM readings
JOIN participants USING (participant_id)
JOIN games USING (game_id)
GROUP BY ALL
