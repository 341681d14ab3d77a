-- uses: mapped_steps
WITH footprints AS (
    SELECT *, count(*) OVER (PARTITION BY participant_id) AS size
    FROM (SELECT DISTINCT participant_id, player_id, map_id, cell_x, cell_y FROM mapped_steps)
    QUALIFY size >= 5
)
SELECT own.participant_id, other.participant_id AS match_id, count(*) / (own.size + other.size - count(*)) AS similarity
FROM footprints AS own
JOIN footprints AS other USING (map_id, cell_x, cell_y)
WHERE own.player_id <> other.player_id
GROUP BY own.participant_id, other.participant_id, own.size, other.size
