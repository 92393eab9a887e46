WITH spread AS (
    SELECT DISTINCT response_id, job, coalesce(http_status, 500) AS status,
        to_timestamp((floor(epoch(sent_at) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM responses
)
SELECT job, window_start, count(*) AS attempts, count(*) FILTER (status IN (200, 201)) AS answered_ok,
    count(*) FILTER (status NOT IN (200, 201) AND status < 500) AS refused, count(*) FILTER (status >= 500) AS faults,
    faults / attempts AS fault_share
FROM spread
GROUP BY job, window_start
