SELECT row_order AS source_row, wave, payload FROM location_sync_plan JOIN org_units USING (unit_id)
