SELECT row_order, household_id, members, village FROM facility_report_detail
