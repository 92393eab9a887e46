SELECT created_by, households, population, unallocated, nets, bales, loose FROM worker_plan
