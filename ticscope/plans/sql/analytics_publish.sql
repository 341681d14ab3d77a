-- uses: session_duration_by_map, trajectory_extremes, above_average_responses, top_hotspot, shortest_path_ux
-- uses: player_distance_speed, player_movement, sector_hotspots, player_ux_summary
SELECT report, row_count, coalesce(total, 0)::DOUBLE AS total
FROM (
    SELECT 'session_duration_by_map' AS report, count(*) AS row_count, sum(sesiones) AS total
    FROM session_duration_by_map
    UNION ALL SELECT 'trajectory_extremes', count(*), sum(trayectoria_max) FROM trajectory_extremes
    UNION ALL SELECT 'above_average_responses', count(*), sum(score) FROM above_average_responses
    UNION ALL SELECT 'top_hotspot', count(*), sum(visitas) FROM top_hotspot
    UNION ALL SELECT 'shortest_path_ux', count(*), sum(ux_promedio) FROM shortest_path_ux
    UNION ALL SELECT 'player_distance_speed', count(*), sum(distancia_total) FROM player_distance_speed
    UNION ALL SELECT 'player_movement', count(*), sum(tics_totales) FROM player_movement
    UNION ALL SELECT 'sector_hotspots', count(*), sum(visitas) FROM sector_hotspots
    UNION ALL SELECT 'player_ux_summary', count(*), sum(items) FROM player_ux_summary
)
