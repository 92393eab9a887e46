WITH tried AS (
    SELECT plan.*, coalesce(outcome, 'pending') AS state, created_uuid, error
    FROM location_sync_plan AS plan
    JOIN org_units USING (unit_id)
    LEFT JOIN delivery_outcomes ON job = 'location' AND source_row = row_order
)
SELECT own.location_name, own.wave, own.state, own.created_uuid AS location_uuid,
    coalesce(own.parent_uuid, above.created_uuid) AS parent_uuid,
    own.state <> 'created' AND above.state IS DISTINCT FROM 'pending' AS ready, own.error
FROM tried AS own LEFT JOIN tried AS above ON above.location_name = own.parent_name
