-- uses: sample_steps
SELECT participant_id,
       segment_no,
       min(tic) AS first_tic,
       max(tic) AS last_tic,
       count(*) AS samples,
       coalesce(sum(step) FILTER (elapsed <= 70), 0) AS dist,
       arg_min_null(elapsed, place) AS gap_before
FROM (
    SELECT *, 1 + count(*) FILTER (elapsed > 70) OVER (PARTITION BY participant_id ORDER BY place) AS segment_no
    FROM sample_steps
)
GROUP BY participant_id, segment_no
