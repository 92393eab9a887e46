SELECT page_id, position, envelope, readable,
    coalesce(entry ->> 'id', entry ->> 'uuid') AS entry_id,
    coalesce(entry ->> 'name', entry ->> 'username') AS entry_name,
    if(json_type(entry, '$.level') LIKE '%BIGINT', try_cast(entry ->> 'level' AS INTEGER), NULL) AS unit_level,
    entry ->> '$.parent.id' AS parent_id, entry ->> '$.parent.name' AS parent_name
FROM page_entries
