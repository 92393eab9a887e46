WITH listed AS (
    SELECT user_id, unnest(unit_ids) AS listed_id FROM existing_users
)
SELECT user_id, username, count(DISTINCT ancestor_id) AS assigned_units,
    count(DISTINCT listed_id) - assigned_units AS unknown_units, count(DISTINCT unit_id) AS visible_units,
    count(DISTINCT unit_id) FILTER (unit_level = 5) AS visible_catchments, min(ancestor_level) AS top_level
FROM existing_users
LEFT JOIN listed USING (user_id)
LEFT JOIN org_ancestor_closure ON ancestor_id = listed_id
LEFT JOIN org_units USING (unit_id)
GROUP BY user_id, username
