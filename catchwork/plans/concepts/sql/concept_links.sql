WITH lists AS (
    SELECT row_order, unnest(['answer', 'member']) AS link, unnest([answers, set_members]) AS listed FROM concepts
), folded AS (
    SELECT *, list_filter(
        [lower(trim(regexp_replace(piece, $gap, ' ', 'g'))) FOR piece IN string_split(listed, ';')],
        lambda piece: piece <> ''
    ) AS items
    FROM lists
), pieces AS (
    SELECT DISTINCT row_order, link, items, unnest(items) AS item FROM folded
)
SELECT pieces.row_order, link, item, list_position(items, item) AS position, target.row_order AS target_row,
    coalesce(n_matches, 0) AS n_matches
FROM pieces LEFT JOIN concept_terms AS target ON term = item
