SELECT facility, population, nets FROM facility_plan WHERE NOT is_total
