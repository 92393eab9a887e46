SELECT row_order, facility, position FROM facility_report_detail
