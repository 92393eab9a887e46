SELECT 'facility' AS plan, facility AS group_key, unallocated FROM facility_plan WHERE NOT is_total
UNION ALL
SELECT 'worker', created_by, unallocated FROM worker_plan
