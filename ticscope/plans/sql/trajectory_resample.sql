WITH kept AS (
    SELECT participant_id, tic, pos_x, pos_y
    FROM telemetry
    QUALIFY row_number() OVER (PARTITION BY participant_id, tic ORDER BY pos_x, pos_y) = 1
), legs AS (
    SELECT *, lead(tic::BIGINT) OVER along - tic AS gap, lead(pos_x) OVER along AS to_x, lead(pos_y) OVER along AS to_y
    FROM kept
    WINDOW along AS (PARTITION BY participant_id ORDER BY tic)
)
SELECT *, false AS interpolated FROM kept WHERE tic // 35 * 35 = tic
UNION ALL
SELECT participant_id,
       (tic + passed)::INT,
       pos_x + (to_x - pos_x) * passed / gap,
       pos_y + (to_y - pos_y) * passed / gap,
       true
FROM (SELECT *, unnest(range(1, gap)) AS passed FROM legs WHERE gap <= 350)
WHERE (tic + passed) // 35 * 35 = tic + passed
