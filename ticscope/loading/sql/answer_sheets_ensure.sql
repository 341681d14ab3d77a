WITH due AS (
    SELECT id AS user_id,
           unnest((SELECT list(DISTINCT instrument_id) FROM ux_items WHERE instrument_name = 'NEEDS9')) AS instrument_id
    FROM volunteers
    WHERE consent_given
)
SELECT user_id,
       instrument_id,
       count(answer_id) = 0 AS created,
       min(answer_id) AS stored_answer_id,
       count(*) AS sheets
FROM due
LEFT JOIN ux_answers USING (user_id, instrument_id)
GROUP BY user_id, instrument_id
