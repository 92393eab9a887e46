WITH RECURSIVE walk AS (
    SELECT regexp_replace(unit_name, '-DHO$', '') AS district, unit_id AS root_id, n_matches, unit_id, false AS found
    FROM first_named_units
    WHERE ends_with(unit_name, '-DHO')
    UNION
    SELECT district, root_id, n_matches, below.unit_id, below.unit_level = 5
    FROM walk JOIN org_units AS below ON below.parent.id = walk.unit_id
    WHERE NOT found AND below.unit_id <> root_id
)
SELECT district, unit_id, unit_name, unit_level, parent.id AS parent_id, parent.name AS parent_name, root_id, n_matches
FROM walk JOIN org_units USING (unit_id)
WHERE found
