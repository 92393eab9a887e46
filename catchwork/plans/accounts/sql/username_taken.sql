SELECT * EXCLUDE (wanted_by) FROM username_availability
