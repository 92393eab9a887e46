-- The unit that stands for each name among those that reach a root.
SELECT *, count(*) OVER (PARTITION BY unit_name) AS namesakes
FROM rooted_units
QUALIFY row_number() OVER (PARTITION BY unit_name ORDER BY depth, row_order) = 1
