SELECT folder, csv_files, file_name, modified_at, records,
    regexp_replace(file_name, '\.csv$', '') || '_processed_20250519_0830' AS run_label
FROM (SELECT folder, count(age) AS csv_files FROM export_headers GROUP BY folder)
LEFT JOIN (SELECT * FROM export_headers WHERE age = 1) USING (folder)
