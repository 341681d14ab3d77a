-- uses: mapped_steps
SELECT * FROM mapped_steps WHERE place = 1 OR from_x <> cell_x OR from_y <> cell_y
