-- uses: first_submissions
SELECT user_id, item_id, first_submissions.score, answer_id IS NULL AS new_sheet
FROM first_submissions
LEFT JOIN (
    SELECT user_id, instrument_id, min(answer_id) AS answer_id FROM ux_answers GROUP BY ALL
) USING (user_id, instrument_id)
ANTI JOIN ux_responses USING (answer_id, item_id)
