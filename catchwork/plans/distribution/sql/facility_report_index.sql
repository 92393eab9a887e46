WITH bases AS (
    SELECT facility, count(*) AS detail_rows,
        coalesce(nullif(trim(regexp_replace(facility, '[\[\]\\/*?]', '_', 'g')[:30], $white_space), ''), '_') AS base
    FROM registration_needs
    GROUP BY facility
), namesakes AS (
    SELECT *, row_number() OVER (PARTITION BY base ORDER BY facility) AS namesake FROM bases
), offered AS (
    SELECT base,
        unnest(range(1, 1 + (SELECT count(*) FROM bases AS other WHERE starts_with(other.base, own.base)))) AS n
    FROM (SELECT DISTINCT base FROM bases) AS own
), free AS (
    SELECT base, concat(base, '~' || nullif(n, 1)) AS label,
        row_number() OVER (PARTITION BY base ORDER BY n) AS namesake
    FROM offered
    WHERE n = 1 OR base || '~' || n NOT IN (SELECT base FROM bases)
), labelled AS (
    SELECT * FROM namesakes JOIN free USING (base, namesake)
)
SELECT facility, label, row_number() OVER (ORDER BY label, facility) AS position, detail_rows
FROM labelled
