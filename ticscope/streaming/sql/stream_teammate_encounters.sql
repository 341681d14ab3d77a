WITH placed AS (
    SELECT game_id, player_id, participant_id, tic, floor(pos_x / 250)::INT AS cell_x, floor(pos_y / 250)::INT AS cell_y
    FROM telemetry
    JOIN participants USING (participant_id)
)
SELECT a.participant_id AS participant_a,
       b.participant_id AS participant_b,
       game_id,
       count(DISTINCT tic) AS together_tics,
       min(tic) AS first_tic,
       max(tic) AS last_tic
FROM placed AS a
JOIN placed AS b USING (game_id, tic, cell_x, cell_y)
WHERE a.participant_id < b.participant_id AND a.player_id <> b.player_id
GROUP BY ALL
