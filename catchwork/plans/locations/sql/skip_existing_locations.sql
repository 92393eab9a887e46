SELECT location_name, unit_id FROM location_sync_plan
