SELECT line_id, to_json({
    names: [{name: concept_name, locale: 'en', conceptNameType: 'FULLY_SPECIFIED'}],
    descriptions: [{description: description, locale: 'en'}],
    datatype: datatype,
    conceptClass: concept_class
})::VARCHAR AS payload
FROM normalize_text_fields
