-- The last fetched entry of each ID of each collection.
SELECT envelope, entry, entry ->> 'id' AS id, count(*) OVER same_id AS times_seen
FROM page_entries
WHERE id IS NOT NULL
WINDOW same_id AS (PARTITION BY envelope, id)
QUALIFY row_number() OVER (same_id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
