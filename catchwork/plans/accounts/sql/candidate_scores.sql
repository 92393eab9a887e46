-- The edit score of every roster row against every catchment of its district.
WITH texts AS (
    SELECT raw, string_split(trim(lower(regexp_replace(raw, '[^\p{L}\p{N}_]', ' ', 'g'))), '') AS spelling
    FROM (SELECT coalesce(org_unit_name, '') AS raw FROM roster_fuzzy UNION SELECT unit_name FROM district_catchments)
), alphabet AS (
    SELECT list(DISTINCT letter) AS letters FROM (SELECT unnest(spelling) AS letter FROM texts)
), recoded AS MATERIALIZED (
    -- levenshtein() counts bytes, so each character is given one byte.
    SELECT raw, coalesce(
        array_to_string([chr(list_position(letters, letter)) FOR letter IN spelling IF letter <> ''], ''), ''
    ) AS code
    FROM texts, alphabet
), pairs AS (
    SELECT roster.row_order, unit_id, unit.unit_name, unit.parent_name AS facility, org_units.row_order AS unit_order,
        if(len(typed.code) <= len(known.code), typed.code, known.code) AS short,
        if(len(typed.code) <= len(known.code), known.code, typed.code) AS long
    FROM district_catchments AS unit
    JOIN org_units USING (unit_id)
    JOIN roster_fuzzy AS roster USING (district)
    JOIN recoded AS typed ON typed.raw = coalesce(org_unit_name, '')
    JOIN recoded AS known ON known.raw = unit.unit_name
), scored AS (
    SELECT * EXCLUDE (short, long), if(short = '', 0, 100 * (len(short) - list_min([
        levenshtein(short, substr(long, place, len(short))) FOR place IN range(1, len(long) - len(short) + 2)
    ])) // len(short))::INTEGER AS score
    FROM pairs
)
SELECT *, (row_number() OVER (PARTITION BY row_order ORDER BY score DESC, unit_order))::INTEGER AS place,
    count(*) OVER (PARTITION BY row_order, score) AS n_tied
FROM scored
