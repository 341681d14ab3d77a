-- uses: sample_steps
SELECT tel_id, participant_id, tic, px, py, step FROM sample_steps
