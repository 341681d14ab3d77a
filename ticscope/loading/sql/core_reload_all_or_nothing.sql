-- uses: core_model_load, model_row_counts
WITH reloaded AS (
    SELECT rejected,
           unnest(['volunteers', 'players', 'game_maps', 'sectors', 'games', 'participants', 'telemetry',
                   'ux_items', 'ux_answers', 'ux_responses']) AS table_name,
           unnest([usuarios, jugadores, mapas, sectores, partidas, partidas, eventos,
                   (SELECT count(*) FROM ux_items), 0, 0]) AS rows_after_second
    FROM core_model_load
)
SELECT table_name,
       coalesce(total_rows, 0) AS rows_before,
       CASE WHEN rejected > 0 THEN rows_before ELSE rows_after_second END AS rows_after_first,
       rows_after_second
FROM reloaded
LEFT JOIN model_row_counts USING (table_name)
