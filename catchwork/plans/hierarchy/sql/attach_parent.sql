SELECT unit.unit_id, unit.parent.id AS parent_id, above.unit_name AS parent_unit_name, above.unit_level AS parent_level
FROM org_units AS unit LEFT JOIN org_units AS above ON above.unit_id = unit.parent.id
