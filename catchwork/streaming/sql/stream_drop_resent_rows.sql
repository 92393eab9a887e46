SELECT DISTINCT * EXCLUDE (row_order, synced_at) FROM registrations
