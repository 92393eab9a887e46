WITH people AS (
    SELECT roster.row_order, unit_id, lower(trim(regexp_replace(first_name, $gap, ' ', 'g'))) AS given,
        lower(trim(regexp_replace(surname, $gap, ' ', 'g'))) AS kin
    FROM roster_exact AS roster JOIN first_named_units ON unit_name = level_5
    WHERE given <> '' AND kin <> ''
), accounts AS (
    SELECT user_id, unnest(unit_ids) AS unit_id, lower(trim(regexp_replace(first_name, $gap, ' ', 'g'))) AS given,
        lower(trim(regexp_replace(surname, $gap, ' ', 'g'))) AS kin
    FROM existing_users
), checked AS (
    SELECT DISTINCT row_order, min(row_order) OVER person AS first_row, min(user_id) OVER person AS user_id
    FROM people LEFT JOIN accounts USING (unit_id, given, kin)
    WINDOW person AS (PARTITION BY unit_id, given, kin)
)
SELECT row_order, CASE
        WHEN first_row IS NULL THEN 'unchecked'
        WHEN user_id IS NOT NULL THEN 'has_account'
        WHEN first_row <> row_order THEN 'repeat'
        ELSE 'new' END AS verdict,
    first_row, user_id
FROM roster_exact LEFT JOIN checked USING (row_order)
