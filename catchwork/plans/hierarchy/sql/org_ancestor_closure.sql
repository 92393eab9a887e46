WITH RECURSIVE walk AS (
    SELECT unit_id, unit_id AS ancestor_id, unit_level, parent.id AS above, [unit_id] AS seen FROM org_units
    UNION ALL
    SELECT walk.unit_id, up.unit_id, up.unit_level, up.parent.id, list_append(seen, up.unit_id)
    FROM walk JOIN org_units AS up ON up.unit_id = walk.above
    WHERE NOT list_contains(seen, up.unit_id)
)
SELECT unit_id, ancestor_id, (len(seen) - 1)::INTEGER AS distance, unit_level AS ancestor_level FROM walk
