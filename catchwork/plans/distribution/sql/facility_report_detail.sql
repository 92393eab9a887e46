SELECT row_order, facility, row_number() OVER (PARTITION BY facility ORDER BY row_order) AS position,
    * EXCLUDE (row_order, facility) REPLACE (
        coalesce(household_id, 'MISSING_ID') AS household_id,
        coalesce(village, 'Unspecified') AS village,
        coalesce(members, 0) AS members
    )
FROM registration_needs
