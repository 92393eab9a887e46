SELECT created_by, household_id,
    (row_number() OVER (PARTITION BY created_by ORDER BY sha256('round1:' || household_id)))::INTEGER AS visit_no,
    row_order, village, members, count(*) OVER (PARTITION BY created_by) AS households,
    households / ceil(households / 20) AS weight
FROM identified_households
QUALIFY visit_no <= ceil(households / 20)
