WITH ticked AS (
    SELECT *, count(DISTINCT score) OVER (PARTITION BY answer_id, item_id) AS versions
    FROM ux_responses
    JOIN ux_items USING (item_id)
    WHERE score IS NOT NULL
)
SELECT answer_id,
       coalesce(any_value(items), 0) AS items_expected,
       count(DISTINCT item_id) AS items_answered,
       CASE items_answered WHEN 0 THEN 'blank' WHEN items_expected THEN 'complete' ELSE 'partial' END AS status,
       count(DISTINCT item_id) FILTER (versions > 1) AS conflicts,
       items_answered >= 5 AND count(DISTINCT score) = 1 AS straight_line
FROM ux_answers
LEFT JOIN ticked USING (answer_id, instrument_id)
LEFT JOIN (SELECT instrument_id, count(*) AS items FROM ux_items GROUP BY ALL) USING (instrument_id)
GROUP BY answer_id
