-- uses: parsed_lines
SELECT *,
       NOT malformed AND (
           player_name IS NOT NULL AND map_code IS NOT NULL AND celda_250 IS NOT NULL AND pos_z IS NOT NULL
           AND episode > 0 AND tic > 0
           AND try_cast(floor(pos_x / 250) AS INT) IS NOT NULL
           AND try_cast(floor(pos_y / 250) AS INT) IS NOT NULL
           AND coalesce(angulo, 0) >= 0 AND coalesce(angulo, 0) < 360
           AND coalesce(salud, 0) BETWEEN 0 AND 200
           AND coalesce(armadura, 0) BETWEEN 0 AND 200
           AND coalesce(municion, 0) BETWEEN 0 AND 999
       ) IS NOT TRUE AS unloadable
FROM parsed_lines
