WITH requests (job, source_row) AS (
    SELECT 'user_fuzzy', row_order FROM fuzzy_best_match JOIN roster_fuzzy USING (row_order)
    WHERE accepted AND trim(full_name, $white_space) <> ''
    UNION ALL
    SELECT 'user_exact', row_order FROM roster_exact
    WHERE trim(first_name, $white_space) <> '' AND trim(surname, $white_space) <> ''
    UNION ALL
    SELECT 'location', row_order FROM location_sync_plan JOIN org_units USING (unit_id)
    UNION ALL
    SELECT 'concept', line_id FROM concept_import WHERE outcome <> 'rejected'
)
SELECT job, source_row, coalesce(outcome, 'pending') AS delivery
FROM requests LEFT JOIN delivery_outcomes USING (job, source_row)
