SELECT * EXCLUDE (is_total, position) FROM facility_plan WHERE is_total
