WITH needs AS (
    SELECT facility, sum(nets) AS nets, sum(sum(nets)) OVER () AS national FROM registration_needs GROUP BY facility
), shares AS (
    SELECT facility, nets, 4 * national // 250 AS stock,
        stock * nets // greatest(national, 1) AS whole, stock * nets % greatest(national, 1) AS rest
    FROM needs
)
SELECT facility, nets::BIGINT AS nets,
    (whole + if(row_number() OVER (ORDER BY rest DESC, facility) <= stock - sum(whole) OVER (), 1, 0))::BIGINT
        AS bales_granted,
    (nets - 50 * bales_granted)::BIGINT AS shortfall
FROM shares
