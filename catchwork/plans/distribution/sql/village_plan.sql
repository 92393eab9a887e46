SELECT coalesce(org_unit_name, '') AS catchment_area,
    coalesce(nullif(lower(trim(regexp_replace(village, $gap, ' ', 'g'))), ''), 'unspecified') AS village,
    count(*) AS households, count(DISTINCT created_by) AS workers, sum(coalesce(members, 0))::BIGINT AS population,
    sum(nets)::BIGINT AS nets, sum(nets)::BIGINT // 50 AS bales, sum(nets)::BIGINT % 50 AS loose
FROM worker_households
GROUP BY 1, 2
