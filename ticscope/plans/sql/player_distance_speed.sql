-- uses: walked_paths
SELECT player_name,
       round(sum(dist)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS distancia_total,
       sum(tics)::BIGINT AS tics_totales,
       round((sum(dist) / nullif(tics_totales, 0))::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS velocidad_media_por_tic
FROM walked_paths
GROUP BY player_name
