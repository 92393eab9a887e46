WITH pulled AS (
    SELECT id, entry ->> 'name' AS name, entry ->> '$.parent.id' AS above,
        if(json_type(entry, '$.level') LIKE '%BIGINT', try_cast(entry ->> 'level' AS INTEGER), NULL) AS level
    FROM last_entries
    WHERE envelope = 'organisationUnits'
), compared AS (
    SELECT *, coalesce(id = unit_id AND name IS DISTINCT FROM unit_name, false) AS renamed,
        coalesce(id = unit_id AND above IS DISTINCT FROM parent.id, false) AS moved
    FROM org_units FULL JOIN pulled ON id = unit_id
)
SELECT coalesce(id, unit_id) AS unit_id, CASE
        WHEN compared.unit_id IS NULL THEN 'inserted'
        WHEN id IS NULL THEN 'unseen'
        WHEN renamed OR moved OR level IS DISTINCT FROM unit_level THEN 'updated'
        ELSE 'unchanged' END AS change,
    if(id IS NULL, unit_name, name) AS unit_name, if(id IS NULL, unit_level, level) AS unit_level,
    if(id IS NULL, parent.id, above) AS parent_id, renamed, moved
FROM compared
