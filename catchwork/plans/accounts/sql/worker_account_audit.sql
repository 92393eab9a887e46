WITH visits AS (
    SELECT created_by, namesakes, if(
        regexp_matches(created_by, '\([^(]*\)$'), regexp_extract(created_by, '\(([^(]*)\)$', 1), created_by
    ) AS login
    FROM registrations
    LEFT JOIN (SELECT unit_name, list(unit_id) AS namesakes FROM org_units GROUP BY 1) ON unit_name = org_unit_name
    WHERE created_by IS NOT NULL
)
SELECT created_by, login, user_id, count(*) AS registrations, count(*) - count(namesakes) AS unknown_unit,
    count(*) FILTER (list_has_any(namesakes, unit_ids)) AS inside, count(namesakes) - inside AS outside
FROM visits LEFT JOIN existing_users ON username = login
GROUP BY created_by, login, user_id
