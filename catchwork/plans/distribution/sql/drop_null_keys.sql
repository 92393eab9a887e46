SELECT row_order, created_by, coalesce(household_id, '') AS household_id FROM registrations WHERE created_by IS NOT NULL
