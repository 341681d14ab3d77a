WITH RECURSIVE links AS (
    SELECT DISTINCT own.player_id, other.player_id AS mate
    FROM participants AS own
    JOIN participants AS other USING (game_id)
    WHERE own.player_id <> other.player_id
      AND own.player_id IN (SELECT player_id FROM players)
      AND other.player_id IN (SELECT player_id FROM players)
), reach AS (
    SELECT player_id, player_id AS origin FROM players
    UNION
    SELECT mate, origin FROM reach JOIN links USING (player_id) WHERE origin < mate
)
SELECT player_id,
       min(origin) AS group_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM links WHERE links.player_id = reach.player_id) AS teammates
FROM reach
GROUP BY player_id
