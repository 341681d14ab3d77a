WITH joins AS (
    SELECT player_id,
           date_trunc('week', join_time)::DATE AS week_start,
           min(week_start) OVER (PARTITION BY player_id) AS cohort_week
    FROM participants
    WHERE join_time IS NOT NULL
)
SELECT cohort_week,
       (week_start - cohort_week) // 7 AS weeks_later,
       count(DISTINCT player_id) AS players,
       count(DISTINCT player_id) / any_value(cohort_size) AS retained
FROM (SELECT *, count(DISTINCT player_id) OVER (PARTITION BY cohort_week) AS cohort_size FROM joins)
GROUP BY ALL
