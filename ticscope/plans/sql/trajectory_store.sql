-- uses: sample_steps
SELECT participant_id,
       count(*) AS samples,
       min(tic) AS first_tic,
       arg_min(pos_x, place) AS start_x,
       arg_min(pos_y, place) AS start_y,
       max(tic) AS last_tic,
       arg_max(pos_x, place) AS end_x,
       arg_max(pos_y, place) AS end_y
FROM sample_steps
GROUP BY participant_id
