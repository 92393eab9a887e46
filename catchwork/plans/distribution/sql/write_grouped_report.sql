SELECT label, facility, detail_rows, nets
FROM facility_report_index JOIN facility_plan USING (facility)
WHERE NOT is_total
