-- Each worker's last registration of each household.
SELECT * REPLACE (coalesce(household_id, '') AS household_id), count(*) OVER household - 1 AS superseded
FROM registration_needs
WHERE created_by IS NOT NULL
WINDOW household AS (PARTITION BY created_by, coalesce(household_id, ''))
QUALIFY row_order = max(row_order) OVER household
