WITH uuids AS (
    SELECT location_name AS expected_parent, nullif(arg_min(location_uuid, row_order), '') AS parent_uuid
    FROM locations
    GROUP BY 1
)
SELECT location_uuid, location_name, depth AS wave,
    CASE WHEN expected_parent IS NULL THEN 'detach' WHEN parent_uuid IS NULL THEN 'wait' ELSE 'move' END AS action,
    expected_parent, parent_uuid,
    if(action = 'wait', NULL, json_object('parentLocation', parent_uuid)::VARCHAR) AS payload
FROM location_drift
JOIN winning_units ON unit_name = location_name
LEFT JOIN uuids USING (expected_parent)
WHERE verdict IN ('parent_missing', 'wrong_parent')
