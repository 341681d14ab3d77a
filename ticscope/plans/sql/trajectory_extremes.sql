-- uses: walked_paths
SELECT player_name,
       round(min(dist)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS trayectoria_min,
       round(max(dist)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS trayectoria_max
FROM walked_paths
GROUP BY ALL
