SELECT own.location_uuid, own.location_name, winner.parent_name AS expected_parent,
    above.location_name AS actual_parent, CASE
        WHEN winner.unit_id IS NULL THEN 'not_in_tree'
        WHEN own.row_order > min(own.row_order) OVER (PARTITION BY own.location_name) THEN 'duplicate'
        WHEN expected_parent IS NOT DISTINCT FROM actual_parent THEN 'ok'
        WHEN actual_parent IS NULL THEN 'parent_missing'
        ELSE 'wrong_parent' END AS verdict
FROM locations AS own
LEFT JOIN winning_units AS winner ON winner.unit_name = own.location_name
LEFT JOIN locations AS above ON above.location_uuid = own.parent_uuid
