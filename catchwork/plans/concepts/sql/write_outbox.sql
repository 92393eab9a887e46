SELECT 'concept' AS job, line_id AS source_row, sha256('concept:' || line_id) AS request_id, 0 AS wave, payload
FROM concept_payload
