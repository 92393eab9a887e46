SELECT row_order, choice_no, candidate, user_id IS NOT NULL AS taken, user_id AS holder_id,
    count(DISTINCT row_order) OVER (PARTITION BY candidate) AS wanted_by
FROM username_candidates LEFT JOIN existing_users ON username = candidate
