WITH named AS (
    SELECT *, list_where([
        'org_unit_name', 'created_by', 'head_name', 'head_id', 'household_id', 'village', 'members', 'nets_reported',
        'registration_type'
    ], [place IS NOT NULL FOR place IN places]) AS present
    FROM export_headers
)
SELECT folder, file_name, coalesce(array_to_string(present, ','), '') AS available,
    coalesce(array_to_string([
        name FOR name IN ['org_unit_name', 'household_id', 'members'] IF name NOT IN present
    ], ','), '') AS missing_for_facility_plan,
    coalesce(array_to_string([
        name FOR name IN ['org_unit_name', 'created_by', 'household_id', 'members'] IF name NOT IN present
    ], ','), '') AS missing_for_worker_plan,
    len([cell FOR cell IN header IF cell NOT IN titles])::INTEGER AS extra_columns
FROM named
