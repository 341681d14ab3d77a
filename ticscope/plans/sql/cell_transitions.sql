-- uses: cell_visits
SELECT map_id,
       from_x,
       from_y,
       cell_x AS to_x,
       cell_y AS to_y,
       count(*) AS moves,
       count(DISTINCT participant_id) AS movers,
       count(*) / sum(count(*)) OVER (PARTITION BY map_id, from_x, from_y) AS share
FROM cell_visits
WHERE place > 1
GROUP BY map_id, from_x, from_y, cell_x, cell_y
