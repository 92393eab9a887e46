SELECT unit_name, unit_id, depth, namesakes FROM winning_units
