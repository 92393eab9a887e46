-- Every response with whether it is a success, and the UUID or the error that it reports.
WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL) AS document, coalesce(if(
        job = 'location',
        http_status IN (200, 201) AND json_type(document, '$.uuid') = 'VARCHAR' AND (document ->> '$.uuid') <> '',
        http_status = 201
    ), false) AS success
    FROM responses
)
SELECT *, if(success, document ->> '$.uuid', NULL) AS uuid, CASE
    WHEN success THEN NULL
    WHEN job = 'user_fuzzy' THEN coalesce(document ->> '$.message', 'Unknown error')
    WHEN job = 'user_exact' THEN coalesce(document ->> '$.response.errorReports[0].message', 'Unknown error')
    WHEN job = 'concept' THEN coalesce(document ->> '$.error.message', body)
    ELSE body END AS error
FROM parsed
