SELECT row_order, district, min(sent_at) AS created_at,
    (epoch_us(created_at) - epoch_us(submitted_at)) // 1000000 AS wait_seconds, created_at IS NULL AS overdue
FROM roster_fuzzy
LEFT JOIN responses ON job = 'user_fuzzy' AND source_row = row_order AND http_status = 201
    AND sent_at BETWEEN submitted_at AND submitted_at + INTERVAL 24 HOUR
GROUP BY row_order, district, submitted_at
