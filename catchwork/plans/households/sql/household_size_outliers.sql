WITH considered AS (
    SELECT *
    FROM registration_needs
    WHERE members >= 1 AND coalesce(lower(trim(registration_type, $white_space)), '') NOT IN ('school', 'institution')
), quartiles AS (
    SELECT facility, list(members ORDER BY members)[(count(*) + 3) // 4] AS q1,
        list(members ORDER BY members)[(3 * count(*) + 3) // 4] AS q3
    FROM considered
    GROUP BY facility
)
SELECT row_order, facility, household_id, members, q1, q3
FROM considered JOIN quartiles USING (facility)
WHERE members > q3 + 3 * (q3 - q1)
