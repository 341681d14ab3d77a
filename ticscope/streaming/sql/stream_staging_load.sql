-- uses: loadable_staging
SELECT player_name,
       episode,
       map_code,
       count(*) AS samples,
       min(tic) AS first_tic,
       max(tic) AS last_tic,
       count(DISTINCT celda_250) AS sectors
FROM loadable_staging
GROUP BY ALL
