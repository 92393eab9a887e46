WITH kinds AS (
    SELECT facility, members, nets,
        coalesce(nullif(lower(trim(registration_type, $white_space)), ''), 'unspecified') AS registration_type
    FROM registration_needs
)
SELECT facility, registration_type,
    count(*) FILTER (nets = 0) AS rows_0, count(*) FILTER (nets = 1) AS rows_1, count(*) FILTER (nets = 2) AS rows_2,
    count(*) FILTER (nets = 3) AS rows_3, count(*) FILTER (nets = 4) AS rows_4,
    coalesce(sum(members), 0)::BIGINT AS population, coalesce(sum(nets), 0)::BIGINT AS nets
FROM kinds
GROUP BY CUBE (facility, registration_type)
