SELECT map_id,
       cell_size,
       floor(pos_x / cell_size)::BIGINT AS cell_x,
       floor(pos_y / cell_size)::BIGINT AS cell_y,
       count(*) AS visitas,
       count(*) / sum(count(*)) OVER (PARTITION BY map_id, cell_size) AS share
FROM (SELECT participant_id, pos_x, pos_y, unnest([125, 250, 500, 1000]) AS cell_size FROM telemetry)
JOIN participants USING (participant_id)
JOIN games USING (game_id)
GROUP BY map_id, cell_size, cell_x, cell_y
