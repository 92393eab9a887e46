SELECT coalesce(district, '') AS district, to_timestamp(floor(epoch(registered_at) / 3600) * 3600) AS hour_start,
    count(*) AS registrations, coalesce(sum(members), 0)::BIGINT AS population, sum(nets)::BIGINT AS nets
FROM registration_needs
LEFT JOIN (SELECT unit_name, min(district) AS district FROM district_catchments GROUP BY 1) ON unit_name = org_unit_name
WHERE synced_at BETWEEN registered_at AND registered_at + INTERVAL 72 HOUR
GROUP BY 1, 2
