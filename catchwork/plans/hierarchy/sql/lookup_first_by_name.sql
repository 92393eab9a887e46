SELECT unit_name, unit_id, n_matches FROM first_named_units
