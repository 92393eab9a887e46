SELECT * EXCLUDE (parent), parent.id AS parent_id, parent.name AS parent_name FROM org_units
