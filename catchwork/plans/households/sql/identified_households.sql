-- Each worker's last registration of each household that has an ID.
SELECT *
FROM registration_needs
WHERE created_by IS NOT NULL AND household_id IS NOT NULL
QUALIFY row_order = max(row_order) OVER (PARTITION BY created_by, household_id)
