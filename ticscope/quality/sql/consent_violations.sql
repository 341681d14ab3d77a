SELECT id AS user_id,
       consent_given,
       (SELECT count(*) FROM players WHERE players.user_id = id) AS profiles,
       (SELECT count(*) FROM players JOIN participants USING (player_id) WHERE players.user_id = id) AS participations,
       (SELECT count(*)
        FROM players JOIN participants USING (player_id) JOIN telemetry USING (participant_id)
        WHERE players.user_id = id) AS samples,
       (SELECT count(*) FROM ux_answers WHERE ux_answers.user_id = id) AS sheets,
       (SELECT count(*) FROM ux_answers JOIN ux_responses USING (answer_id) WHERE ux_answers.user_id = id) AS responses
FROM volunteers
WHERE consent_given IS NOT TRUE
