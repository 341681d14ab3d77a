SELECT user_name AS player_name, CASE WHEN bool_or(consent_given) THEN 'has_player' ELSE 'no_consent' END AS status
FROM volunteers
WHERE user_name NOT IN (SELECT players.player_name FROM players)
GROUP BY user_name
HAVING count(*) FILTER (consent_given AND id NOT IN (SELECT user_id FROM players)) = 0
