WITH reasons AS (
    SELECT job, coalesce(error, '') AS error, count(*) AS requests, sum(attempts)::BIGINT AS attempts,
        min(source_row) AS example_row
    FROM delivery_outcomes
    WHERE outcome = 'failed'
    GROUP BY 1, 2
)
SELECT job, (row_number() OVER (PARTITION BY job ORDER BY requests DESC, error))::INTEGER AS place,
    error, requests, attempts, requests / sum(requests) OVER (PARTITION BY job) AS share, example_row
FROM reasons
QUALIFY place <= 5
