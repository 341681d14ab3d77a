-- uses: first_submissions
SELECT user_id,
       subscale,
       count(*) AS items,
       (sign(sum(score)) * ((200 * abs(sum(score)) + items) // (2 * items)))::DOUBLE / 100 AS puntaje_medio
FROM first_submissions
GROUP BY user_id, subscale
