SELECT created_by, household_id, row_number() OVER (PARTITION BY created_by ORDER BY household_id) AS position,
    row_order, org_unit_name AS catchment_area, coalesce(head_name, '') AS head_name, coalesce(head_id, '') AS head_id,
    coalesce(members, 0) AS members, nets, coalesce(registration_type, '') AS registration_type, superseded
FROM worker_households
