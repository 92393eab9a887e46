WITH counted AS (
    SELECT unit_id, unit_name, parent.id AS parent_id,
        (SELECT count(*) FROM registrations WHERE org_unit_name = unit_name) AS registrations,
        (SELECT count(*) FROM existing_users WHERE list_contains(unit_ids, unit_id)) AS accounts
    FROM org_units
    WHERE unit_level = 5
)
SELECT *, CASE WHEN registrations > 0 THEN 'no_account' WHEN accounts > 0 THEN 'no_registrations' ELSE 'both' END AS gap
FROM counted
WHERE registrations = 0 OR accounts = 0
