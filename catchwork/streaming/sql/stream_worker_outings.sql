WITH visits AS (
    SELECT *, registered_at > lag(registered_at) OVER (PARTITION BY created_by ORDER BY registered_at)
        + INTERVAL 30 MINUTE AS after_pause
    FROM registration_needs
    WHERE created_by IS NOT NULL AND registered_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY created_by ORDER BY registered_at) AS outing FROM visits
)
SELECT created_by, min(registered_at) AS started_at, max(registered_at) AS ended_at, count(*) AS registrations,
    sum(nets)::BIGINT AS nets
FROM numbered
GROUP BY created_by, outing
