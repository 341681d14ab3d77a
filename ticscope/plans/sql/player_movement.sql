-- uses: walked_paths
SELECT player_id,
       player_name,
       sum(dist) AS distancia_total,
       sum(tics)::BIGINT AS tics_totales,
       distancia_total / nullif(tics_totales, 0) AS velocidad_media
FROM walked_paths
GROUP BY player_id, player_name
