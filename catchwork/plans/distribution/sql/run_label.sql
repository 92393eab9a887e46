SELECT folder, file_name, 'ITN_Report_20250519_0830' AS facility_report, latest.run_label AS worker_report
FROM latest_export AS latest
WHERE csv_files > 0
