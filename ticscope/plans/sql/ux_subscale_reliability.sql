-- uses: keyed_responses
WITH subscales AS (
    SELECT instrument_id, subscale, count(*) AS items
    FROM ux_items
    WHERE subscale IS NOT NULL
    GROUP BY ALL
    HAVING items > 1
), totals AS (
    SELECT instrument_id, subscale, answer_id, sum(keyed) AS total
    FROM keyed_responses
    JOIN subscales USING (instrument_id, subscale)
    GROUP BY instrument_id, subscale, answer_id, items
    HAVING count(*) = items
), of_totals AS (
    SELECT instrument_id, subscale, count(*) AS complete, var_samp(total) AS total_variance FROM totals GROUP BY ALL
), of_items AS (
    SELECT instrument_id, subscale, item_id, var_samp(keyed) AS item_variance
    FROM keyed_responses
    SEMI JOIN totals USING (instrument_id, subscale, answer_id)
    GROUP BY ALL
)
SELECT instrument_id,
       subscale,
       items,
       coalesce(complete, 0) AS sheets,
       items / (items - 1) * (1 - sum(item_variance) / nullif(total_variance, 0)) AS alpha
FROM subscales
LEFT JOIN of_totals USING (instrument_id, subscale)
LEFT JOIN of_items USING (instrument_id, subscale)
GROUP BY instrument_id, subscale, items, complete, total_variance
