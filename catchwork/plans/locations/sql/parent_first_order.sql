SELECT unit_id, parent_id, depth FROM rooted_units
