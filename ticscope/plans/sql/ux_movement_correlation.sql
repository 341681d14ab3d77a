-- uses: player_movement, player_ux_summary
WITH paired AS (
    SELECT subscale,
           puntaje_medio,
           unnest(['distancia_total', 'tics_totales', 'velocidad_media']) AS measure,
           unnest([distancia_total, tics_totales, velocidad_media]) AS amount
    FROM player_movement
    JOIN player_ux_summary USING (player_id)
    WHERE puntaje_medio IS NOT NULL
), fitted AS (
    SELECT subscale,
           measure,
           count(amount) AS pairs,
           pairs > 2 AND count(DISTINCT amount) > 1
               AND count(DISTINCT puntaje_medio) FILTER (amount NOTNULL) > 1 AS varies,
           corr(puntaje_medio, amount) AS r,
           regr_slope(puntaje_medio, amount) AS gradient
    FROM paired
    GROUP BY subscale, measure
)
SELECT subscale, measure, pairs, if(varies, r, NULL) AS pearson, if(varies, gradient, NULL) AS slope FROM fitted
