SELECT * FROM flatten_parent WHERE unit_level = 5
