SELECT created_by, worker FROM worker_plan
