WITH used AS (
    SELECT org_unit_name, count(*) AS registrations, facility
    FROM registration_needs
    WHERE org_unit_name IS NOT NULL
    GROUP BY ALL
)
SELECT used.*, coalesce(unit.n_matches, 0) AS n_matches, unit.unit_id, above.unit_name AS tree_facility, CASE
    WHEN unit.unit_id IS NULL THEN 'unknown_unit'
    WHEN unit.n_matches > 1 THEN 'ambiguous'
    WHEN above.unit_id IS NULL THEN 'no_parent'
    WHEN facility = trim(above.unit_name, $white_space) THEN 'agrees'
    ELSE 'differs' END AS verdict
FROM used
LEFT JOIN first_named_units AS unit ON unit.unit_name = org_unit_name
LEFT JOIN org_units AS above ON above.unit_id = unit.parent.id
