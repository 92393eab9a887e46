SELECT * EXCLUDE (row_order, registered_at, synced_at) FROM registrations
