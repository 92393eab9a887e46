WITH claims AS (
    SELECT row_order, concept_class, concept_name AS claimed, true AS is_name FROM concepts
    UNION ALL
    SELECT row_order, concept_class, unnest(string_split(synonyms, ';')), false FROM concepts
)
SELECT lower(trim(regexp_replace(claimed, $gap, ' ', 'g'))) AS term, count(DISTINCT row_order) AS concepts,
    count(*) FILTER (is_name) AS as_name, min(row_order) AS first_row,
    count(DISTINCT nullif(lower(trim(regexp_replace(concept_class, $gap, ' ', 'g'))), '')) AS classes
FROM claims
WHERE term <> ''
GROUP BY term
HAVING count(DISTINCT row_order) > 1
