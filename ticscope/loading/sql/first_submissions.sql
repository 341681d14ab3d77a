SELECT user_id, item_id, instrument_id, subscale, score
FROM ux_score_feed
JOIN (SELECT user_name, min(id) AS user_id FROM volunteers WHERE consent_given GROUP BY ALL) USING (user_name)
JOIN (
    SELECT * FROM ux_items QUALIFY item_id = min(item_id) OVER (PARTITION BY instrument_name, item_pos)
) USING (instrument_name, item_pos)
WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY submitted_at NULLS LAST, score) = 1
