WITH cells AS (
    SELECT element_id, field, value, coalesce(trim(value, $white_space), '') = '' AS blank
    FROM data_element_catalog UNPIVOT INCLUDE NULLS (
        value FOR field IN (
            element_name, short_name, code, domain_type, value_type, aggregation_type, category_combo_id
        )
    )
)
SELECT element_id, field, 'missing' AS problem, value FROM cells WHERE blank AND field <> 'code'
UNION ALL
SELECT element_id, field, 'too_long', value FROM cells WHERE field = 'short_name' AND len(value) > 50
UNION ALL
SELECT element_id, field, 'not_unique', value
FROM cells
WHERE NOT blank AND field IN ('element_name', 'short_name', 'code')
QUALIFY count(*) OVER (PARTITION BY field, value) > 1
