SELECT ancestor_id AS root_id, unit_id, unit_name
FROM org_units JOIN org_ancestor_closure USING (unit_id)
WHERE unit_level = 5
QUALIFY ancestor_level = 3 AND count(*) FILTER (ancestor_level = 5) OVER (PARTITION BY unit_id ORDER BY distance) = 1
