WITH stored AS (
    SELECT term, row_order,
        [coalesce(trim(cell, $white_space), '') FOR cell IN [description, concept_class, datatype]] AS was
    FROM concept_terms
), incoming AS (
    SELECT lower(trim(regexp_replace(concept_name, $gap, ' ', 'g'))) AS term, line_id,
        [description, concept_class, datatype] AS given
    FROM concept_records
    WHERE accepted AND term <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY term)
), merged AS (
    SELECT *, [
        CASE WHEN was IS NULL THEN coalesce(given[place], ['', 'Symptom', 'N/A'][place])
            ELSE coalesce(nullif(given[place], ''), was[place]) END
        FOR place IN [1, 2, 3]
    ] AS now
    FROM stored FULL JOIN incoming USING (term)
)
SELECT term, CASE
        WHEN line_id IS NULL THEN 'kept'
        WHEN row_order IS NULL THEN 'inserted'
        WHEN now = was THEN 'unchanged'
        ELSE 'updated' END AS change,
    now[1] AS description, now[2] AS concept_class, now[3] AS datatype, row_order, line_id
FROM merged
