SELECT extracts.*, row_order FROM district_catchments AS extracts JOIN org_units USING (unit_id)
