SELECT player_id, player_name, item_id, score
FROM ux_responses
JOIN ux_answers USING (answer_id)
JOIN players USING (user_id)
WHERE user_id IN (SELECT id FROM volunteers)
