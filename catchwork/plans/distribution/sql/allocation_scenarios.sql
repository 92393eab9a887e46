WITH cases AS (
    SELECT facility, greatest(members, 0) AS people, nets AS usual, unnest([2, 3, 4, 5, 6]) AS net_cap
    FROM registration_needs
), totals AS (
    SELECT facility, net_cap, sum(least(ceil(people / 2), net_cap))::BIGINT AS nets, sum(usual)::BIGINT AS usual,
        count(*) FILTER (people > 2 * net_cap) AS capped_rows,
        sum(greatest(people - 2 * net_cap, 0))::BIGINT AS people_uncovered
    FROM cases
    GROUP BY facility, net_cap
)
SELECT facility, net_cap, nets, nets // 50 AS bales, nets % 50 AS loose, capped_rows, people_uncovered,
    nets - usual AS nets_delta
FROM totals
