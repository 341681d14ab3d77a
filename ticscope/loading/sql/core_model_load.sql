-- uses: loadable_staging
SELECT count(DISTINCT player_name) AS usuarios,
       count(DISTINCT player_name) AS jugadores,
       count(DISTINCT (episode, map_code)) AS mapas,
       count(DISTINCT (episode, map_code, celda_250)) AS sectores,
       count(DISTINCT (player_name, episode, map_code)) AS partidas,
       count(*) AS eventos,
       (SELECT count(*) FROM raw_telemetry) - count(*) AS rejected
FROM loadable_staging
