SELECT * EXCLUDE (position) FROM worker_report_detail
