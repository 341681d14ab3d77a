-- uses: keyed_responses
WITH complete AS (
    SELECT *, sum(keyed) OVER sheet - keyed AS rest
    FROM keyed_responses
    JOIN (SELECT instrument_id, subscale, count(*) AS items FROM ux_items GROUP BY ALL) USING (instrument_id, subscale)
    WINDOW sheet AS (PARTITION BY answer_id, instrument_id, subscale)
    QUALIFY items > 1 AND count(*) OVER sheet = items
)
SELECT item_id,
       instrument_id,
       subscale,
       count(*) AS sheets,
       if(var_pop(keyed) * var_pop(rest) > 0, corr(keyed, rest), NULL) AS item_rest_correlation,
       (items - 1) / nullif(items - 2, 0) * (
           1 - (sum(var_pop(keyed)) OVER (PARTITION BY instrument_id, subscale) - var_pop(keyed))
               / nullif(var_pop(rest), 0)
       ) AS alpha_without
FROM complete
GROUP BY item_id, instrument_id, subscale, items
