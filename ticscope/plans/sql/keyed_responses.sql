SELECT answer_id,
       ux_items.*,
       score,
       if(ends_with(item_text, '(R)'), scale_min::BIGINT + scale_max - score, score) AS keyed
FROM ux_responses
JOIN ux_items USING (item_id)
WHERE score >= scale_min AND score <= scale_max
QUALIFY response_item_id = min(response_item_id) OVER (PARTITION BY answer_id, item_id)
