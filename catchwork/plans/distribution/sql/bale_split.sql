SELECT facility, nets, bales, loose FROM facility_plan WHERE NOT is_total
