SELECT worker, created_by, position FROM worker_plan
