-- uses: sample_steps
SELECT registered_at::DATE AS arrival_date,
       count(*) AS samples,
       count(*) FILTER (elapsed = 0) AS repeated_tics,
       count(*) FILTER (elapsed > 70) AS gaps,
       coalesce(sum(elapsed) FILTER (elapsed > 70), 0)::BIGINT AS gap_tics,
       count(*) FILTER (elapsed > 0 AND registered_at < arrival_before) AS overtakings
FROM (
    SELECT *, lag(registered_at) OVER (PARTITION BY participant_id ORDER BY place) AS arrival_before FROM sample_steps
)
GROUP BY ALL
