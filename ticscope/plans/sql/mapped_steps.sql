-- uses: sample_steps
SELECT sample_steps.*, game_id, player_id, map_id, start_timestamp
FROM sample_steps
JOIN participants USING (participant_id)
JOIN games USING (game_id)
