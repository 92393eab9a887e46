SELECT row_order, unit_id, unit_name, score, coalesce(n_tied, 0) AS n_tied, coalesce(score >= 80, false) AS accepted
FROM roster_fuzzy LEFT JOIN (SELECT * FROM candidate_scores WHERE place = 1) USING (row_order)
