-- Every registration with its facility and the nets due to it.
SELECT *,
    CASE WHEN regexp_matches(org_unit_name, '\([^)]*\)')
        THEN trim(regexp_extract(org_unit_name, '\(([^)]*)\)', 1), $white_space)
        ELSE 'Unspecified Facility' END AS facility,
    CASE WHEN members > 6 THEN 4 WHEN members > 4 THEN 3 WHEN members > 2 THEN 2 WHEN members > 0 THEN 1
        ELSE 0 END::BIGINT AS nets
FROM registrations
