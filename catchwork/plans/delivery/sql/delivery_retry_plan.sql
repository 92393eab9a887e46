SELECT job, source_row, attempts, http_status,
    CASE
        WHEN http_status IS NULL OR http_status // 100 = 2 THEN 'verify'
        WHEN http_status >= 500 OR http_status IN (408, 429) THEN 'retry'
        WHEN http_status IN (401, 403) THEN 'authorise'
        ELSE 'correct' END AS action,
    if(action = 'retry', last_sent_at + to_minutes(1 << least(attempts - 1, 10)), NULL) AS retry_at
FROM delivery_outcomes
JOIN (SELECT job, source_row, max(sent_at) AS last_sent_at FROM responses GROUP BY ALL) USING (job, source_row)
WHERE outcome = 'failed'
