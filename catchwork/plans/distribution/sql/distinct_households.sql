SELECT facility, households FROM facility_plan WHERE NOT is_total
