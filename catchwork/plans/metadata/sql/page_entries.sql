-- The entries of the readable pages, and one row for each other page.
WITH parsed AS (
    SELECT *, if(http_status = 200 AND json_valid(body), body, NULL) AS document,
        coalesce(json_type(document) = 'OBJECT', false) AS readable,
        json_extract(json_extract(document, '/' || envelope), '$[*]') AS entries
    FROM api_pages
)
SELECT page_id, generate_subscripts(entries, 1)::INTEGER AS position, envelope, readable, fetched_at,
    unnest(entries) AS entry
FROM parsed
WHERE readable
UNION ALL
SELECT page_id, 0, envelope, readable, fetched_at, NULL FROM parsed WHERE NOT readable
