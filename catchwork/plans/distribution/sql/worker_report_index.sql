WITH bases AS (
    SELECT created_by, households, regexp_replace(worker || ' - ' || catchments, '[\[\]:*?/]', '', 'g')[:31] AS base
    FROM worker_plan
), namesakes AS (
    SELECT *, row_number() OVER (PARTITION BY base ORDER BY created_by) AS namesake FROM bases
), offered AS (
    SELECT base,
        unnest(range(1, 1 + (SELECT count(*) FROM bases AS other WHERE starts_with(other.base, own.base)))) AS n
    FROM (SELECT DISTINCT base FROM bases) AS own
), free AS (
    SELECT base, concat(base, '~' || nullif(n, 1)) AS label,
        row_number() OVER (PARTITION BY base ORDER BY n) AS namesake
    FROM offered
    WHERE n = 1 OR base || '~' || n NOT IN (SELECT base FROM bases)
)
SELECT created_by, label, row_number() OVER (ORDER BY created_by) AS position, households AS detail_rows
FROM namesakes JOIN free USING (base, namesake)
