-- The first unit of each name.
SELECT *, count(*) OVER (PARTITION BY unit_name) AS n_matches
FROM org_units
QUALIFY row_order = min(row_order) OVER (PARTITION BY unit_name)
