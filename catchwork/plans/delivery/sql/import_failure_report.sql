WITH sources AS (
    SELECT 'concept' AS job, line_id AS source_row, concept_name AS record_name, file_name, line_no
    FROM concept_lines LEFT JOIN concept_import USING (line_id)
    UNION ALL SELECT 'user_fuzzy', row_order, full_name, NULL, NULL FROM roster_fuzzy
    UNION ALL SELECT 'user_exact', row_order, concat_ws(' ', first_name, surname), NULL, NULL FROM roster_exact
    UNION ALL SELECT 'location', row_order, unit_name, NULL, NULL FROM org_units
)
SELECT job, source_row, sources.job IS NOT NULL AS source_found, record_name, file_name, line_no, attempts,
    http_status, error
FROM delivery_outcomes LEFT JOIN sources USING (job, source_row)
WHERE outcome = 'failed'
