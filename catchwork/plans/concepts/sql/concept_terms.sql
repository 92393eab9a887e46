-- The first concept of each folded name.
SELECT *, lower(trim(regexp_replace(concept_name, $gap, ' ', 'g'))) AS term, count(*) OVER alike AS n_matches
FROM concepts
WHERE term <> ''
WINDOW alike AS (PARTITION BY term)
QUALIFY row_order = min(row_order) OVER alike
