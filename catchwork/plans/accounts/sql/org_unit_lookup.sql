WITH requested AS (
    SELECT level_4 AS requested_name, count(*) AS requests FROM roster_exact WHERE level_4 IS NOT NULL GROUP BY 1
), found AS (
    SELECT facility.unit_name AS requested_name, unit.unit_id, unit.unit_name, unit.parent.id AS parent_id,
        unit.parent.name AS parent_name
    FROM org_units AS unit JOIN org_units AS facility ON facility.unit_id = unit.parent.id
    WHERE unit.unit_level = 5 AND facility.unit_level = 4
)
SELECT requested_name, unit_id, unit_name, parent_id, parent_name, requests
FROM requested LEFT JOIN found USING (requested_name)
