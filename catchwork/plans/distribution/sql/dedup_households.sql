SELECT created_by, household_id, row_order, superseded FROM worker_households
