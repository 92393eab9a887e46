SELECT household_id, row_order, org_unit_name, created_by, members, nets,
    count(*) OVER household AS uploads, min(synced_at) OVER household AS first_synced_at
FROM registration_needs
WHERE household_id IS NOT NULL
WINDOW household AS (PARTITION BY household_id)
QUALIFY row_number() OVER (household ORDER BY registered_at DESC NULLS LAST, row_order DESC) = 1
