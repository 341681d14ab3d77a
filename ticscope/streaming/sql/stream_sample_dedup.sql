SELECT participant_id, tic, tel_id, pos_x, pos_y, registered_at
FROM telemetry
QUALIFY row_number() OVER (PARTITION BY participant_id, tic ORDER BY registered_at, tel_id) = 1
