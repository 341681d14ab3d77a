-- uses: loadable_staging
SELECT * EXCLUDE (celda_250) FROM loadable_staging
