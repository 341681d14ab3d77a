-- uses: mapped_steps
WITH lives AS (
    SELECT map_id,
           bool_or(salud = 0) AS died,
           (coalesce(min(tic) FILTER (salud = 0), max(tic))::BIGINT - min(tic)) // 175 * 5 AS from_second
    FROM mapped_steps
    GROUP BY map_id, participant_id
), periods AS (
    SELECT map_id,
           from_second,
           (SELECT count(*) FROM lives WHERE map_id = own.map_id AND from_second >= own.from_second) AS at_risk,
           count(*) AS deaths
    FROM lives AS own
    WHERE died
    GROUP BY map_id, from_second
)
SELECT *, product((at_risk - deaths) / at_risk) OVER (PARTITION BY map_id ORDER BY from_second) AS survival FROM periods
