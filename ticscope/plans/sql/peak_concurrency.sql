WITH stays AS (
    SELECT map_id, join_time, leave_time FROM participants JOIN games USING (game_id) WHERE leave_time > join_time
), arrivals AS (
    SELECT map_id,
           join_time,
           (SELECT count(*)
            FROM stays AS other
            WHERE other.map_id = own.map_id AND other.join_time <= own.join_time AND own.join_time < other.leave_time
           ) AS present
    FROM stays AS own
)
SELECT map_id,
       join_time::DATE AS play_date,
       count(*) AS joins,
       max(present) AS peak,
       first(join_time ORDER BY present DESC, join_time) AS peak_at
FROM arrivals
GROUP BY ALL
