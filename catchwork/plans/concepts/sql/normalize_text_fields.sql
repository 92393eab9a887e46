SELECT line_id, concept_name, description, coalesce(concept_class, 'Symptom') AS concept_class,
    coalesce(datatype, 'N/A') AS datatype
FROM concept_records
WHERE accepted
