SELECT org_unit_name, household_id, members FROM registrations
