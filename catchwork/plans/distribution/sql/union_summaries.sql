SELECT * EXCLUDE (position) FROM facility_plan
