WITH asked AS (
    SELECT * FROM ux_items
    WHERE instrument_name = 'NEEDS9'
    QUALIFY item_id = min(item_id) OVER (PARTITION BY item_pos)
)
SELECT id AS user_id, 'NEEDS9' AS questionnaire, item_pos, subscale, scale_min, scale_max, item_text
FROM volunteers, asked
WHERE consent_given
  AND id IN (SELECT players.user_id FROM players JOIN participants USING (player_id))
  AND NOT EXISTS (
      SELECT 1 FROM ux_answers JOIN ux_responses USING (answer_id)
      WHERE ux_answers.user_id = id AND ux_responses.item_id = asked.item_id AND score IS NOT NULL
  )
