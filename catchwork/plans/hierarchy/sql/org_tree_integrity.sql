WITH checked AS (
    SELECT unit.*, above.unit_level AS above_level, above.unit_name AS above_name,
        EXISTS (
            SELECT 1 FROM org_ancestor_closure AS pair WHERE pair.unit_id = above.unit_id AND ancestor_id = unit.unit_id
        ) AS in_ring,
        unit.unit_id IN (SELECT unit_id FROM rooted_units) AS rooted,
        count(*) OVER (PARTITION BY unit.parent.id, lower(trim(regexp_replace(unit.unit_name, $gap, ' ', 'g'))))
            AS alike
    FROM org_units AS unit LEFT JOIN org_units AS above ON above.unit_id = unit.parent.id
), listed AS (
    SELECT unit_id, unnest([
        if(parent.id IS NULL AND unit_level <> 1, 'extra_root', NULL),
        if(parent.id IS NOT NULL AND above_name IS NULL, 'unknown_parent', NULL),
        if(in_ring, 'in_ring', NULL),
        if(NOT rooted AND NOT in_ring, 'below_ring', NULL),
        if(unit_level <> above_level + 1, 'level_gap', NULL),
        if(above_name IS NOT NULL AND parent.name IS DISTINCT FROM above_name, 'stale_parent_name', NULL),
        if(parent.id IS NOT NULL AND alike > 1, 'sibling_namesake', NULL)
    ]) AS problem, unit_name
    FROM checked
)
SELECT * FROM listed WHERE problem IS NOT NULL
