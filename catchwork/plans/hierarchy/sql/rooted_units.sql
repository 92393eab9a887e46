-- The units that reach a root, each with its path from there.
WITH RECURSIVE walk AS (
    SELECT unit_id, unit_name, row_order, NULL::VARCHAR AS parent_id, NULL::VARCHAR AS parent_name, 0 AS depth,
        [{id: unit_id, name: unit_name, level: unit_level}] AS path
    FROM org_units
    WHERE parent.id IS NULL OR parent.id NOT IN (SELECT unit_id FROM org_units)
    UNION ALL
    SELECT below.unit_id, below.unit_name, below.row_order, walk.unit_id, walk.unit_name, depth + 1,
        list_append(path, {id: below.unit_id, name: below.unit_name, level: below.unit_level})
    FROM walk JOIN org_units AS below ON below.parent.id = walk.unit_id
)
SELECT * FROM walk
