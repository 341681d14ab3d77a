-- uses: loadable_staging
SELECT DISTINCT player_name,
       player_name AS user_name,
       NULL::VARCHAR AS user_genre,
       NULL::VARCHAR AS user_level_of_exp,
       true AS consent_given
FROM loadable_staging
