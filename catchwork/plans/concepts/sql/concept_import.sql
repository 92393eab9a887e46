SELECT line_id, if(accepted, coalesce(outcome, 'pending'), 'rejected') AS outcome, fields.* EXCLUDE (line_id), payload,
    if(accepted, error, NULL) AS error
FROM concept_records
LEFT JOIN normalize_text_fields AS fields USING (line_id)
LEFT JOIN concept_payload USING (line_id)
LEFT JOIN delivery_outcomes ON job = 'concept' AND source_row = line_id
