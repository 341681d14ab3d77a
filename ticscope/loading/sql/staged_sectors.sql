-- uses: loadable_staging
SELECT DISTINCT episode, map_code, celda_250 AS sector_code FROM loadable_staging
