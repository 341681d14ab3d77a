-- uses: player_positions
SELECT map_id,
       cell_x,
       cell_y,
       count(*) AS together_tics,
       count(DISTINCT game_id) AS shared_games,
       max(present) AS peak_players
FROM (
    SELECT game_id, tic, floor(pos_x / 250)::INT AS cell_x, floor(pos_y / 250)::INT AS cell_y, count(*) AS present
    FROM player_positions
    GROUP BY ALL
    HAVING present > 1
)
JOIN games USING (game_id)
GROUP BY ALL
