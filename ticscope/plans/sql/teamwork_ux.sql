-- uses: player_positions
WITH team_tics AS (
    SELECT player_id, count(*) OVER (PARTITION BY game_id, tic, floor(pos_x / 250), floor(pos_y / 250)) AS present
    FROM player_positions
    WHERE game_id IN (SELECT game_id FROM participants GROUP BY game_id HAVING count(DISTINCT player_id) > 1)
), manners AS (
    SELECT user_id,
           CASE WHEN count(present) = 0 THEN 'solo'
                WHEN avg((present > 1)::INT) >= 0.5 THEN 'together'
                ELSE 'apart' END AS manner
    FROM players
    SEMI JOIN participants USING (player_id)
    LEFT JOIN team_tics USING (player_id)
    GROUP BY user_id
), respondents AS (
    SELECT user_id, subscale, avg(score) AS own_mean
    FROM ux_answers
    JOIN ux_responses USING (answer_id)
    JOIN ux_items USING (item_id)
    WHERE instrument_name = 'NEEDS9' AND score NOTNULL AND user_id IN (SELECT id FROM volunteers WHERE consent_given)
    GROUP BY ALL
)
SELECT subscale, manner, count(*) AS respondents, avg(own_mean) AS mean_score
FROM respondents
JOIN manners USING (user_id)
GROUP BY ALL
