-- uses: consent_violations
SELECT user_id,
       if(participations > 0, 'blocked', 'deleted') AS status,
       participations AS blocking_rows,
       if(participations > 0, 0, profiles) AS players_deleted,
       if(participations > 0, 0, sheets) AS sheets_deleted,
       if(participations > 0, 0, responses) AS responses_deleted
FROM consent_violations
