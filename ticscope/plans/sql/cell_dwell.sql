-- uses: mapped_steps
SELECT map_id,
       cell_x,
       cell_y,
       count(*) FILTER (place = 1 OR from_x <> cell_x OR from_y <> cell_y) AS entries,
       count(DISTINCT participant_id) AS visitors,
       coalesce(sum(wait) FILTER (wait <= 70), 0)::BIGINT AS dwell_tics
FROM (SELECT *, lead(elapsed) OVER (PARTITION BY participant_id ORDER BY place) AS wait FROM mapped_steps)
GROUP BY ALL
