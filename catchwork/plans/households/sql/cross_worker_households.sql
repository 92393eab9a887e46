SELECT household_id, count(*) AS workers, count(DISTINCT facility) AS facilities, sum(nets)::BIGINT AS nets,
    max(row_order) AS last_row, arg_max(created_by, row_order) AS last_creator,
    (sum(nets) - arg_max(nets, row_order))::BIGINT AS surplus_nets
FROM identified_households
GROUP BY household_id
HAVING count(*) > 1
