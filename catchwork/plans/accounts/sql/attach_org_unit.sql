SELECT row_order, unit_id, unit_name, facility FROM candidate_scores WHERE place = 1 AND score >= 80
