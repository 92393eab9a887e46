SELECT created_by, catchments FROM worker_plan
