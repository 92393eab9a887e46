WITH uuids AS (
    SELECT location_name AS parent_name, arg_min(location_uuid, row_order) AS parent_uuid FROM locations GROUP BY 1
)
SELECT unit_name AS location_name, unit_id, depth AS wave, parent_name, parent_uuid,
    json_merge_patch('{}', json_object(
        'name', unit_name, 'description', 'Org unit ID: ' || unit_id, 'parentLocation', nullif(parent_uuid, '')
    ))::VARCHAR AS payload
FROM winning_units LEFT JOIN uuids USING (parent_name)
WHERE unit_name NOT IN (SELECT parent_name FROM uuids)
