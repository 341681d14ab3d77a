-- uses: keyed_responses
SELECT answer_id, subscale, user_id, count(*) AS items, avg(keyed) AS keyed_mean
FROM keyed_responses
JOIN ux_answers USING (answer_id, instrument_id)
GROUP BY ALL
