WITH lineages AS (
    SELECT pair.unit_id, coalesce(list(above.unit_name) FILTER (distance > 0), []) AS upper_names
    FROM org_ancestor_closure AS pair JOIN org_units AS above ON above.unit_id = ancestor_id
    GROUP BY pair.unit_id
), tried AS (
    SELECT roster.row_order, unit.unit_id AS named_id, unit.row_order AS unit_order,
        list_has_all(upper_names, [name FOR name IN [level_1, level_2, level_3, level_4] IF name IS NOT NULL]) AS fits
    FROM roster_exact AS roster
    LEFT JOIN org_units AS unit ON unit_name = level_5
    LEFT JOIN lineages USING (unit_id)
)
SELECT row_order, count(named_id) AS n_named, count(named_id) FILTER (fits) AS n_fitting,
    arg_min(named_id, unit_order) AS first_hit_id, arg_min(named_id, unit_order) FILTER (fits) AS unit_id, CASE
        WHEN n_named = 0 THEN 'unknown'
        WHEN n_fitting = 0 THEN 'path_mismatch'
        WHEN unit_id = first_hit_id THEN 'same'
        ELSE 'corrected' END AS verdict
FROM tried
GROUP BY row_order
