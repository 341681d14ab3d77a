-- uses: sample_steps
SELECT tel_id, participant_id, cell_x, cell_y, '(' || cell_x || ',' || cell_y || ')' AS celda FROM sample_steps
