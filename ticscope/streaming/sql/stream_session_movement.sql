-- uses: session_summary
SELECT participant_id, samples, dist, tics, speed FROM session_summary
