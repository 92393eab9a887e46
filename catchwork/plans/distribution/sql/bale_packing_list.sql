WITH single_nets AS (
    SELECT row_order, facility, org_unit_name, village, unnest(range(nets)) AS copy FROM registration_needs
), numbered AS (
    SELECT row_order, facility, count(*) OVER (PARTITION BY facility) // 50 * 50 AS baled,
        row_number() OVER (
            PARTITION BY facility ORDER BY org_unit_name NULLS FIRST, village NULLS FIRST, row_order, copy
        ) AS net
    FROM single_nets
)
SELECT row_order, facility, count(*) AS nets, min(net) AS first_net, (min(net) + 49) // 50 AS first_bale,
    (max(net) + 49) // 50 AS last_bale, count(*) FILTER (net > baled) AS loose_nets
FROM numbered
GROUP BY row_order, facility
