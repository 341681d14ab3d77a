-- uses: player_positions
SELECT player_a,
       player_b,
       count(DISTINCT game_id) AS shared_games,
       count(*) AS shared_tics,
       avg(apart) AS mean_distance,
       count(*) FILTER (apart <= 250) AS close_tics
FROM (
    SELECT game_id,
           a.player_id AS player_a,
           b.player_id AS player_b,
           sqrt((a.pos_x - b.pos_x) ** 2 + (a.pos_y - b.pos_y) ** 2) AS apart
    FROM player_positions AS a
    JOIN player_positions AS b USING (game_id, tic)
    WHERE a.player_id < b.player_id
)
GROUP BY ALL
