WITH visits AS (
    SELECT *, row_number() OVER in_time AS visit, count(*) OVER (PARTITION BY household_id) AS visits
    FROM registration_needs
    WHERE household_id IS NOT NULL AND registered_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY household_id ORDER BY registered_at, row_order)
    QUALIFY visit = 1
        OR org_unit_name IS DISTINCT FROM lag(org_unit_name) OVER in_time
        OR members IS DISTINCT FROM lag(members) OVER in_time
)
SELECT household_id, (row_number() OVER in_turn)::INTEGER AS version_no, org_unit_name, members, nets,
    registered_at AS valid_from, lead(registered_at) OVER in_turn AS valid_to,
    coalesce(lead(visit) OVER in_turn, visits + 1) - visit AS uploads
FROM visits
WINDOW in_turn AS (PARTITION BY household_id ORDER BY visit)
