-- uses: session_summary, player_responses
WITH keen AS (
    SELECT player_id, sum(tics)::BIGINT AS dur_tics
    FROM session_summary
    JOIN participants USING (participant_id)
    GROUP BY player_id
    QUALIFY sum(tics) * count(*) OVER () > sum(sum(tics)) OVER ()
)
SELECT player_name, dur_tics, item_pos, subscale, score
FROM player_responses
JOIN keen USING (player_id)
JOIN ux_items USING (item_id)
