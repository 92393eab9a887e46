SELECT facility, (row_number() OVER (PARTITION BY facility ORDER BY count(*) DESC, created_by))::INTEGER AS place,
    created_by, count(*) AS households, count(*) / sum(count(*)) OVER (PARTITION BY facility) AS share
FROM worker_households
GROUP BY facility, created_by
QUALIFY place <= 3
