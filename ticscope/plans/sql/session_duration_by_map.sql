-- uses: mapped_steps
SELECT map_code,
       map_name,
       count(*) AS sesiones,
       ((20 * sum(tics) + 35 * count(*)) // (70 * count(*)))::DOUBLE / 10 AS duracion_media_seg
FROM (SELECT game_id, map_id, max(tic)::BIGINT - min(tic) AS tics FROM mapped_steps GROUP BY ALL)
JOIN game_maps ON id_map = map_id
GROUP BY ALL
