WITH arrivals AS (
    SELECT participant_id, tic, pos_x, pos_y, date_trunc('week', registered_at)::DATE AS arrived FROM telemetry
), so_far AS (
    SELECT week_start,
           participant_id,
           tic,
           sqrt((pos_x - lag(pos_x) OVER along) ** 2 + (pos_y - lag(pos_y) OVER along) ** 2) AS step
    FROM (SELECT DISTINCT participant_id, arrived AS week_start FROM arrivals)
    JOIN arrivals USING (participant_id)
    WHERE arrived <= week_start
    WINDOW along AS (PARTITION BY week_start, participant_id ORDER BY tic, pos_x, pos_y)
)
SELECT week_start, participant_id, count(*) AS samples, max(tic)::BIGINT - min(tic) AS tics, sum(step) AS dist
FROM so_far
GROUP BY ALL
