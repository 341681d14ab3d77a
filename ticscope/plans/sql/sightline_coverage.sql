WITH nearby AS (
    SELECT map_id, participant_id, angulo, fov, dx = 0 AND dy = 0 AS own,
           floor(pos_x / 250)::BIGINT + dx AS cell_x,
           floor(pos_y / 250)::BIGINT + dy AS cell_y,
           250 * cell_x + 125 - pos_x AS east,
           250 * cell_y + 125 - pos_y AS north
    FROM telemetry
    JOIN participants USING (participant_id)
    JOIN games USING (game_id), range(-4, 5) AS across (dx), range(-4, 5) AS along (dy)
),
judged AS (
    SELECT *, abs(degrees(atan2(north, east)) - angulo) % 360 AS turn,
           NOT own AND angulo >= 0 AND angulo < 360 AND fov > 0 AND fov <= 360
               AND east * east + north * north <= 750 * 750 AND least(turn, 360 - turn) <= fov / 2 + 0.000001 AS seen
    FROM nearby
)
SELECT map_id, cell_x, cell_y, count(*) FILTER (seen) AS views,
       count(DISTINCT participant_id) FILTER (seen) AS viewers, count(*) FILTER (own) AS samples
FROM judged
WHERE own OR seen
GROUP BY map_id, cell_x, cell_y
