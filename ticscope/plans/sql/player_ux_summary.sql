-- uses: player_responses
SELECT player_id,
       player_name,
       subscale,
       (sign(sum(score)) * ((200 * abs(sum(score)) + count(score)) // (2 * count(score))))::DOUBLE / 100
           AS puntaje_medio,
       count(*) AS items
FROM player_responses
JOIN ux_items USING (item_id)
GROUP BY ALL
