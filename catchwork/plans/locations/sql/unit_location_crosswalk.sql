WITH existing AS (
    SELECT location_name, arg_min(location_uuid, row_order) AS location_uuid FROM locations GROUP BY 1
), own AS (
    SELECT unit_id, unit_name, coalesce(existing.location_uuid, sent.location_uuid) AS location_uuid, CASE
        WHEN existing.location_uuid IS NOT NULL THEN 'existing'
        WHEN sent.location_uuid IS NOT NULL THEN 'created'
        ELSE 'none' END AS origin
    FROM org_units
    LEFT JOIN existing ON existing.location_name = unit_name
    LEFT JOIN location_sync_resume AS sent ON sent.location_name = unit_name
), nearest AS (
    SELECT way.unit_id, ancestor_id AS nearest_unit_id, location_uuid AS nearest_uuid, distance AS steps_up
    FROM org_ancestor_closure AS way JOIN own ON own.unit_id = ancestor_id
    WHERE location_uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY way.unit_id ORDER BY distance) = 1
)
SELECT * FROM own LEFT JOIN nearest USING (unit_id)
