WITH newest AS (
    SELECT folder, file_name
    FROM export_headers
    WHERE is_csv AND complete
    QUALIFY age = min(age) OVER (PARTITION BY folder)
), totals AS (
    SELECT folder, file_name, count(*) FILTER (outcome = 'ok') AS ok_rows,
        count(*) FILTER (outcome <> 'ok') AS rejected_rows, coalesce(sum(members), 0)::BIGINT AS population,
        coalesce(sum(nets), 0)::BIGINT AS nets
    FROM newest LEFT JOIN export_records USING (folder, file_name)
    GROUP BY folder, file_name
)
SELECT *, nets // 50 AS bales, nets % 50 AS loose FROM totals
