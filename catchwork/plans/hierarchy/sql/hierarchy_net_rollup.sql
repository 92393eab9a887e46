WITH below AS (
    SELECT ancestor_id AS unit_id, household_id, members, nets
    FROM registration_needs
    JOIN first_named_units ON unit_name = org_unit_name
    JOIN org_ancestor_closure USING (unit_id)
), totals AS (
    SELECT unit_id, unit_name, unit_level, count(nets) AS registrations, count(DISTINCT household_id) AS households,
        coalesce(sum(members), 0)::BIGINT AS population, coalesce(sum(nets), 0)::BIGINT AS nets
    FROM org_units LEFT JOIN below USING (unit_id)
    GROUP BY 1, 2, 3
)
SELECT *, nets // 50 AS bales, nets % 50 AS loose FROM totals
