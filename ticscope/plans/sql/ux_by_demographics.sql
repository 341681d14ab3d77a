WITH respondents AS (
    SELECT id,
           subscale,
           if(user_genre IN ('male', 'female', 'non_binary', 'prefer_not_to_say'), user_genre, 'unknown') AS own_genre,
           if(user_level_of_exp IN ('beginner', 'intermediate', 'advanced', 'expert'), user_level_of_exp, 'unknown')
               AS own_level,
           avg(score) AS own_mean
    FROM volunteers
    JOIN ux_answers ON user_id = id
    JOIN ux_responses USING (answer_id)
    JOIN ux_items USING (item_id)
    WHERE consent_given AND instrument_name = 'NEEDS9' AND score IS NOT NULL
    GROUP BY ALL
)
SELECT subscale,
       coalesce(own_genre, 'all') AS genre,
       coalesce(own_level, 'all') AS experience,
       count(*) AS respondents,
       avg(own_mean) AS mean_score
FROM respondents
GROUP BY subscale, CUBE (own_genre, own_level)
