WITH RECURSIVE direct AS MATERIALIZED (
    SELECT row_order, target_row FROM concept_links WHERE link = 'member' AND target_row IS NOT NULL
), levels AS (
    SELECT row_order AS set_row, list(target_row) AS newest, list(target_row) AS seen, 1 AS distance
    FROM direct
    GROUP BY row_order
    UNION ALL
    SELECT set_row, list(DISTINCT target_row), seen || list(DISTINCT target_row), distance + 1
    FROM (SELECT *, unnest(newest) AS row_order FROM levels) JOIN direct USING (row_order)
    WHERE NOT list_contains(seen, target_row)
    GROUP BY set_row, seen, distance
)
SELECT set_row, member_row, distance, concept_name AS member_name,
    member_row NOT IN (SELECT row_order FROM direct) AS is_leaf
FROM (SELECT *, unnest(newest) AS member_row FROM levels) JOIN concepts ON row_order = member_row
