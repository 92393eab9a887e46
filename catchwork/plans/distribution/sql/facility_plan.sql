WITH facilities AS (
    SELECT facility, false AS is_total,
        count(DISTINCT coalesce(household_id, 'MISSING_ID')) AS households,
        sum(coalesce(members, 0))::BIGINT AS population,
        count(*) FILTER (coalesce(members, 0) <= 0) AS unallocated,
        sum(nets)::BIGINT AS nets
    FROM registration_needs
    GROUP BY facility
), with_total AS (
    SELECT * FROM facilities
    UNION ALL
    SELECT 'NATIONAL TOTAL', true, coalesce(sum(COLUMNS(* EXCLUDE (facility, is_total))), 0)::BIGINT FROM facilities
)
SELECT *, nets // 50 AS bales, nets % 50 AS loose, row_number() OVER (ORDER BY facility, is_total) AS position
FROM with_total
