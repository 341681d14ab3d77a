WITH scored AS (
    SELECT item_id, response_item_id, score, if(score < scale_min OR score > scale_max, NULL, score) AS usable
    FROM ux_items
    LEFT JOIN ux_responses USING (item_id)
)
SELECT item_id,
       count(response_item_id) AS responses,
       count(response_item_id) - count(score) AS null_scores,
       count(score) - count(usable) AS off_scale,
       avg(usable) AS mean_score,
       stddev_samp(usable) AS sd_score,
       median(usable::DOUBLE) AS median_score,
       first(usable ORDER BY frequency DESC, usable) AS mode_score
FROM (SELECT *, count(usable) OVER (PARTITION BY item_id, usable) AS frequency FROM scored)
GROUP BY item_id
