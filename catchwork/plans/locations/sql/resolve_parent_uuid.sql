SELECT location_name, parent_uuid FROM location_sync_resume
