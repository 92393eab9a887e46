WITH RECURSIVE trees AS (
    SELECT false AS is_new, unit_id, unit_level, parent.id AS parent_id FROM org_units
    UNION ALL
    SELECT true, unit_id, unit_level, parent_id FROM org_unit_refresh
), ways AS (
    SELECT is_new, unit_id AS start_id, unit_id, unit_level, parent_id, [unit_id] AS visited FROM trees
    UNION ALL
    SELECT ways.is_new, start_id, above.unit_id, above.unit_level, above.parent_id, list_append(visited, above.unit_id)
    FROM ways JOIN trees AS above ON above.is_new = ways.is_new AND above.unit_id = ways.parent_id
    WHERE NOT list_contains(visited, above.unit_id)
), placed AS (
    SELECT start_id,
        arg_min(unit_id, len(visited)) FILTER (unit_level = 4 AND NOT is_new) AS old_facility_id,
        arg_min(unit_id, len(visited)) FILTER (unit_level = 4 AND is_new) AS new_facility_id,
        arg_min(unit_id, len(visited)) FILTER (unit_level = 3 AND NOT is_new) AS old_district_id,
        arg_min(unit_id, len(visited)) FILTER (unit_level = 3 AND is_new) AS new_district_id
    FROM ways
    GROUP BY start_id
), need AS (
    SELECT unit_id, count(*) AS registrations, sum(nets)::BIGINT AS nets
    FROM registration_needs JOIN first_named_units ON unit_name = org_unit_name
    GROUP BY unit_id
)
SELECT unit_id, unit_name, placed.* EXCLUDE (start_id), coalesce(need.registrations, 0) AS registrations,
    coalesce(nets, 0) AS nets, (SELECT count(*) FROM existing_users WHERE list_contains(unit_ids, unit_id)) AS accounts
FROM org_units JOIN placed ON start_id = unit_id LEFT JOIN need USING (unit_id)
WHERE old_facility_id IS DISTINCT FROM new_facility_id OR old_district_id IS DISTINCT FROM new_district_id
