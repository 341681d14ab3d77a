SELECT participant_id,
       tic,
       count(*) AS copies,
       count(DISTINCT (pos_x, pos_y)) AS positions,
       first(tel_id ORDER BY registered_at, tel_id) AS first_tel_id,
       max(registered_at) AS last_registered_at
FROM telemetry
GROUP BY participant_id, tic
HAVING copies > 1
