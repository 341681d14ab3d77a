-- uses: session_summary
SELECT players.*, game_id, dist, tics
FROM session_summary
JOIN participants USING (participant_id)
JOIN players USING (player_id)
WHERE samples > 1
