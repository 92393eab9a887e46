SELECT * EXCLUDE (is_total, position)
FROM facility_plan
JOIN (SELECT facility, max(synced_at) AS last_synced_at FROM registration_needs GROUP BY facility) USING (facility)
WHERE NOT is_total
