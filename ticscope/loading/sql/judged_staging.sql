SELECT *,
       concat_ws(',',
           CASE WHEN player_name IS NULL THEN 'player_name:null' END,
           CASE WHEN episode IS NULL THEN 'episode:null' WHEN episode < 1 THEN 'episode:range' END,
           CASE WHEN map_code IS NULL THEN 'map_code:null' END,
           CASE WHEN celda_250 IS NULL THEN 'celda_250:null' END,
           CASE WHEN tic IS NULL THEN 'tic:null' WHEN tic < 1 THEN 'tic:range' END,
           CASE WHEN pos_x IS NULL THEN 'pos_x:null'
                WHEN try_cast(floor(pos_x / 250) AS INT) IS NULL THEN 'pos_x:range' END,
           CASE WHEN pos_y IS NULL THEN 'pos_y:null'
                WHEN try_cast(floor(pos_y / 250) AS INT) IS NULL THEN 'pos_y:range' END,
           CASE WHEN pos_z IS NULL THEN 'pos_z:null' END,
           CASE WHEN isnan(angulo) OR angulo < 0 OR angulo >= 360 THEN 'angulo:range' END,
           CASE WHEN salud NOT BETWEEN 0 AND 200 THEN 'salud:range' END,
           CASE WHEN armadura NOT BETWEEN 0 AND 200 THEN 'armadura:range' END,
           CASE WHEN municion NOT BETWEEN 0 AND 999 THEN 'municion:range' END
       ) AS reasons
FROM raw_telemetry
