WITH attempts AS (
    SELECT DISTINCT *, floor(epoch(sent_at) / 3600)::BIGINT AS hour_no, coalesce(http_status, 500) >= 500 AS fault
    FROM responses
), bad_hours AS (
    SELECT hour_no, hour_no - row_number() OVER (ORDER BY hour_no) AS run
    FROM attempts
    GROUP BY hour_no
    HAVING 2 * count(*) FILTER (fault) >= count(*)
), runs AS (
    SELECT to_timestamp(min(hour_no) * 3600) AS started_at, to_timestamp((max(hour_no) + 1) * 3600) AS ended_at
    FROM bad_hours
    GROUP BY run
), tries AS (
    SELECT *, max(sent_at) OVER (PARTITION BY job, source_row) AS last_try FROM attempts
), requests AS (
    SELECT started_at, ended_at, count(*) AS sent, count(*) FILTER (fault) AS failed, max(last_try) AS last_try
    FROM runs JOIN tries ON sent_at >= started_at AND sent_at < ended_at
    GROUP BY started_at, ended_at, job, source_row
)
SELECT started_at, ended_at, sum(sent)::BIGINT AS responses, sum(failed)::BIGINT AS faults,
    count(*) FILTER (failed > 0) AS requests_hit, count(*) FILTER (failed = sent AND last_try < ended_at) AS not_retried
FROM requests
GROUP BY started_at, ended_at
