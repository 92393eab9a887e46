SELECT id AS element_id, entry ->> 'name' AS element_name, entry ->> 'shortName' AS short_name,
    entry ->> 'code' AS code, entry ->> 'domainType' AS domain_type, entry ->> 'valueType' AS value_type,
    entry ->> 'aggregationType' AS aggregation_type,
    if(json_type(entry, '$.zeroIsSignificant') = 'BOOLEAN', (entry ->> 'zeroIsSignificant') = 'true', NULL)
        AS zero_is_significant,
    entry ->> '$.categoryCombo.id' AS category_combo_id, entry ->> '$.optionSet.id' AS option_set_id, times_seen
FROM last_entries
WHERE envelope = 'dataElements'
