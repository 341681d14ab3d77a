-- uses: loadable_staging
SELECT episode,
       map_code,
       coalesce((SELECT min(map_name) FROM game_maps WHERE game_maps.map_code = played.map_code), map_code) AS map_name,
       250 AS wide,
       250 AS length
FROM (SELECT DISTINCT episode, map_code FROM loadable_staging) AS played
