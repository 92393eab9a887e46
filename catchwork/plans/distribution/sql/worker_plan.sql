WITH totals AS (
    SELECT created_by,
        trim(regexp_replace(created_by, '\([\p{L}\p{N}_]+\)', '', 'g'), $white_space) AS plain,
        count(*) AS households,
        sum(coalesce(members, 0))::BIGINT AS population,
        count(*) FILTER (coalesce(members, 0) = 0) AS unallocated,
        sum(nets)::BIGINT AS nets
    FROM worker_households
    GROUP BY created_by
), areas AS (
    SELECT created_by, coalesce(string_agg(org_unit_name, ',' ORDER BY first_id), '') AS catchments
    FROM (SELECT created_by, org_unit_name, min(household_id) AS first_id FROM worker_households GROUP BY ALL)
    GROUP BY created_by
)
SELECT created_by, trim(array_to_string(list_reverse(string_split(plain, ', ')), ' '), $white_space) AS worker,
    catchments, households, population, unallocated, nets, nets AS nets_allocated,
    nets // 50 AS bales, nets % 50 AS loose, row_number() OVER (ORDER BY worker, created_by) AS position
FROM totals JOIN areas USING (created_by)
