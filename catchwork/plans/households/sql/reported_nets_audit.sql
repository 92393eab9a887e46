SELECT created_by, count(*) AS households, count(*) - count(nets_reported) AS unreported,
    count(*) FILTER (nets_reported > nets) AS over_rows, count(*) FILTER (nets_reported < nets) AS under_rows,
    sum(greatest(nets_reported - nets, 0))::BIGINT AS excess_nets,
    sum(greatest(nets - nets_reported, 0))::BIGINT AS short_nets,
    over_rows / nullif(count(nets_reported), 0) AS over_share
FROM worker_households
GROUP BY created_by
