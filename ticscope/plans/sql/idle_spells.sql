-- uses: sample_steps
SELECT participant_id, min(tic) AS first_tic, max(tic) AS last_tic, pos_x, pos_y, count(*) AS samples
FROM (
    SELECT *,
           count(*) FILTER (elapsed > 70 OR pos_x <> px OR pos_y <> py)
               OVER (PARTITION BY participant_id ORDER BY place) AS spell
    FROM sample_steps
)
GROUP BY participant_id, spell, pos_x, pos_y
HAVING last_tic::BIGINT - first_tic >= 105
