-- uses: loadable_staging
SELECT DISTINCT player_name,
       episode,
       map_code,
       'finished' AS state,
       NULL::TIMESTAMP AS end_timestamp,
       NULL::TIMESTAMP AS leave_time
FROM loadable_staging
