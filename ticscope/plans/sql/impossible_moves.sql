-- uses: sample_steps
SELECT participant_id,
       count(step) AS steps,
       count(*) FILTER (jump) AS jumps,
       min(tic) FILTER (jump) AS first_jump_tic,
       max(step) FILTER (jump) AS longest_jump,
       sum(step) FILTER (jump) AS jump_dist,
       coalesce(sum(step) FILTER (NOT jump), 0) AS walked_dist
FROM (SELECT *, step > 30 * greatest(elapsed, 1) AS jump FROM sample_steps)
GROUP BY participant_id
HAVING jumps > 0
