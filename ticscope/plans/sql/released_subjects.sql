-- uses: session_summary, ux_keyed_scores
WITH consenting AS (
    SELECT id AS user_id,
           if(user_genre IN ('male', 'female', 'non_binary', 'prefer_not_to_say'), user_genre, 'unknown') AS genre,
           if(user_level_of_exp IN ('beginner', 'intermediate', 'advanced', 'expert'), user_level_of_exp, 'unknown')
               AS experience
    FROM volunteers
    WHERE consent_given
),
play AS (
    SELECT user_id, count(*) AS sessions, sum(tics)::BIGINT AS tics, sum(dist) AS dist
    FROM session_summary JOIN participants USING (participant_id) JOIN players USING (player_id)
    GROUP BY user_id
),
scores AS (
    SELECT user_id,
           avg(keyed_mean) FILTER (subscale = 'Agency') AS agency,
           avg(keyed_mean) FILTER (subscale = 'Mastery') AS mastery,
           avg(keyed_mean) FILTER (subscale = 'Kinship') AS kinship
    FROM ux_keyed_scores JOIN ux_answers USING (answer_id, user_id)
    WHERE instrument_id IN (SELECT instrument_id FROM ux_items WHERE instrument_name = 'NEEDS9')
    GROUP BY user_id
)
SELECT user_id, if(alike < 5, 'suppressed', genre) AS genre, if(alike < 5, 'suppressed', experience) AS experience,
       coalesce(sessions, 0) AS sessions, coalesce(tics, 0) AS tics, coalesce(dist, 0) AS dist, agency, mastery, kinship
FROM (SELECT *, count(*) OVER (PARTITION BY genre, experience) AS alike FROM consenting)
LEFT JOIN play USING (user_id)
LEFT JOIN scores USING (user_id)
