SELECT job, source_row, count(*) OVER request AS attempts, if(success, 'created', 'failed') AS outcome, http_status,
    uuid AS created_uuid, error
FROM (SELECT DISTINCT * FROM judged_responses)
WINDOW request AS (PARTITION BY job, source_row)
QUALIFY 1 = if(
    bool_or(success) OVER request,
    row_number() OVER (request ORDER BY success DESC, sent_at, response_id),
    row_number() OVER (request ORDER BY sent_at DESC, response_id DESC)
)
