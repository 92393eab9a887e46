WITH doubtful AS (
    SELECT row_order, if(accepted, 'tie', 'low_score') AS reason FROM fuzzy_best_match WHERE NOT accepted OR n_tied > 1
)
SELECT row_order, place, reason, unit_id, unit_name, facility, score
FROM candidate_scores JOIN doubtful USING (row_order)
WHERE place <= 3
