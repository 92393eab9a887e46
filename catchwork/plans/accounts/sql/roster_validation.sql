WITH both_rosters AS (
    SELECT 'fuzzy' AS roster, row_order, [full_name] AS name_parts, org_unit_name AS unit, role_id, email,
        district IS NULL OR district || '-DHO' NOT IN (SELECT unit_name FROM org_units) AS unknown_district,
        false AS unknown_unit,
        group_id IS NOT NULL AND group_id NOT IN (SELECT group_id FROM user_groups) AS unknown_group,
        row_order > min(row_order) OVER (
            PARTITION BY district, full_name, org_unit_name, role_id, group_id, email, phone
        ) AS repeated
    FROM roster_fuzzy
    UNION ALL
    SELECT 'exact', row_order, [first_name, surname], level_5, role_id, email,
        false,
        trim(level_5, $white_space) <> '' AND level_5 NOT IN (SELECT unit_name FROM org_units),
        group_name IS NOT NULL AND group_name NOT IN (SELECT group_name FROM user_groups),
        row_order > min(row_order) OVER (
            PARTITION BY first_name, surname, email, phone, role_id,
                level_1, level_2, level_3, level_4, level_5, group_name
        )
    FROM roster_exact
), listed AS (
    SELECT roster, row_order, unnest([
        if(list_contains([coalesce(trim(part, $white_space), '') FOR part IN name_parts], ''), 'blank_name', NULL),
        if(coalesce(trim(unit, $white_space), '') = '', 'blank_unit', NULL),
        if(coalesce(trim(role_id, $white_space), '') = '', 'no_role', NULL),
        if(unknown_district, 'unknown_district', NULL),
        if(unknown_unit, 'unknown_unit', NULL),
        if(unknown_group, 'unknown_group', NULL),
        if(regexp_matches(email, $gap) OR NOT regexp_full_match(email, '[^@]+@[^@]+'), 'bad_email', NULL),
        if(repeated, 'repeated', NULL)
    ]) AS problem
    FROM both_rosters
)
SELECT * FROM listed WHERE problem IS NOT NULL
