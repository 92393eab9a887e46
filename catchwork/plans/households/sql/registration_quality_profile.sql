WITH texts AS (
    SELECT *, if(trim(household_id, $white_space) <> '', household_id, NULL) AS known_id FROM registration_needs
)
SELECT facility, count(*) AS registrations, count(*) - count(known_id) AS missing_id,
    count(*) FILTER (coalesce(trim(created_by, $white_space), '') = '') AS missing_creator,
    count(*) FILTER (coalesce(trim(head_name, $white_space), '') = '') AS missing_head_name,
    count(*) FILTER (coalesce(trim(village, $white_space), '') = '') AS missing_village,
    count(*) - count(members) AS missing_members, count(*) FILTER (members <= 0) AS invalid_members,
    count(known_id) - count(DISTINCT known_id) AS repeated_ids,
    count(*) FILTER (
        registered_at IS NULL OR registered_at > synced_at OR registered_at < synced_at - INTERVAL (365 * 24) HOUR
    ) AS bad_clock
FROM texts
GROUP BY facility
