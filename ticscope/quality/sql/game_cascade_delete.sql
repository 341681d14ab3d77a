SELECT game_id, count(DISTINCT participant_id) AS participants_deleted, count(tel_id) AS samples_deleted
FROM games
LEFT JOIN participants USING (game_id)
LEFT JOIN telemetry USING (participant_id)
WHERE state = 'abandoned'
GROUP BY game_id
