WITH facilities AS (
    SELECT folder,
        CASE WHEN regexp_matches(org_unit_name, '\([^)]*\)')
            THEN trim(regexp_extract(org_unit_name, '\(([^)]*)\)', 1), $white_space)
            ELSE 'Unspecified Facility' END AS facility,
        false AS is_total,
        count(DISTINCT coalesce(household_id, 'MISSING_ID')) AS households,
        sum(coalesce(members, 0))::BIGINT AS population,
        count(*) FILTER (coalesce(members, 0) <= 0) AS unallocated,
        sum(nets)::BIGINT AS nets
    FROM export_records
    WHERE age = 1 AND outcome = 'ok'
    GROUP BY 1, 2
), with_totals AS (
    SELECT * FROM facilities
    UNION ALL
    SELECT folder, 'NATIONAL TOTAL', true, sum(COLUMNS(* EXCLUDE (folder, facility, is_total)))::BIGINT
    FROM facilities
    GROUP BY 1
)
SELECT *, nets // 50 AS bales, nets % 50 AS loose FROM with_totals
