SELECT DISTINCT 'facility' AS plan, facility AS group_key,
    coalesce(nullif(trim(regexp_replace(facility, '[\[\]\\/*?]', '_', 'g')[:30], $white_space), ''), '_') AS label
FROM registration_needs
UNION ALL
SELECT 'worker', created_by, regexp_replace(worker || ' - ' || catchments, '[\[\]:*?/]', '', 'g')[:31] FROM worker_plan
