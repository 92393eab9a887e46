WITH requests AS (
    SELECT district, unit_id, CASE
        WHEN coalesce(trim(full_name, $white_space), '') = '' THEN 'blank_name'
        WHEN NOT accepted THEN 'no_match'
        ELSE coalesce(outcome, 'pending') END AS state
    FROM roster_fuzzy
    JOIN fuzzy_best_match USING (row_order)
    LEFT JOIN delivery_outcomes ON job = 'user_fuzzy' AND source_row = row_order
    UNION ALL
    SELECT district, unit_id, NULL FROM district_catchments
)
SELECT district, count(*) - count(state) AS catchments, count(state) AS requested,
    count(*) FILTER (state = 'blank_name') AS blank_names, count(*) FILTER (state = 'no_match') AS unmatched,
    count(*) FILTER (state = 'created') AS created, count(*) FILTER (state = 'failed') AS failed,
    count(*) FILTER (state = 'pending') AS pending,
    count(DISTINCT unit_id) FILTER (state = 'created') AS staffed_catchments
FROM requests
GROUP BY district
