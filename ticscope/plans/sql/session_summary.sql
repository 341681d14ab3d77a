-- uses: sample_steps
SELECT participant_id,
       count(*) AS samples,
       max(tic)::BIGINT - min(tic) AS tics,
       sum(step) AS dist,
       dist / nullif(tics, 0) AS speed,
       count(DISTINCT (cell_x, cell_y)) AS cells,
       avg(salud) AS mean_health
FROM sample_steps
GROUP BY participant_id
