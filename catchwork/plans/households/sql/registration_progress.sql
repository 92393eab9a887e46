WITH dated AS (
    SELECT *, floor(epoch(synced_at) / 86400)::INTEGER AS day_no,
        day_no = min(day_no) OVER (PARTITION BY facility, household_id) AS first_day
    FROM registration_needs
), calendar AS (
    SELECT facility, unnest(generate_series(min(day_no), max(day_no)))::INTEGER AS day_no FROM dated GROUP BY facility
), daily AS (
    SELECT facility, DATE '1970-01-01' + day_no AS sync_date, count(row_order) AS registrations,
        count(DISTINCT household_id) FILTER (first_day) AS new_households, coalesce(sum(nets), 0)::BIGINT AS nets
    FROM calendar LEFT JOIN dated USING (facility, day_no)
    GROUP BY 1, 2
)
SELECT *, (sum(new_households) OVER by_date)::BIGINT AS households_so_far,
    (sum(nets) OVER by_date)::BIGINT AS nets_so_far,
    sum(registrations) OVER (by_date ROWS 6 PRECEDING) / 7 AS week_average
FROM daily
WINDOW by_date AS (PARTITION BY facility ORDER BY sync_date)
