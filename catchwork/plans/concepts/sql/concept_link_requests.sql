WITH created AS (
    SELECT line_id, file_name, answers, set_members, created_uuid AS concept_uuid,
        lower(trim(regexp_replace(concept_name, $gap, ' ', 'g'))) AS term
    FROM concept_records JOIN delivery_outcomes ON job = 'concept' AND source_row = line_id
    WHERE accepted AND created_uuid <> ''
), lists AS (
    SELECT line_id, file_name, concept_uuid, unnest([true, false]) AS is_answer,
        unnest([string_split(answers, ';'), string_split(set_members, ';')]) AS pieces
    FROM created
), items AS (
    SELECT *, unnest([lower(trim(regexp_replace(piece, $gap, ' ', 'g'))) FOR piece IN pieces]) AS item,
        generate_subscripts(pieces, 1) AS place
    FROM lists
), resolved AS (
    SELECT line_id, concept_uuid, is_answer, item, place, (
        SELECT other.concept_uuid FROM created AS other WHERE other.term = item
        ORDER BY other.file_name <> items.file_name, other.line_id LIMIT 1
    ) AS target
    FROM items
    WHERE item <> ''
), linked AS (
    SELECT line_id, concept_uuid, count(DISTINCT item) FILTER (target IS NULL) AS unresolved,
        list(target ORDER BY place) FILTER (is_first AND is_answer) AS answers,
        list(target ORDER BY place) FILTER (is_first AND NOT is_answer) AS members
    FROM (
        SELECT *, target IS NOT NULL AND place = min(place) OVER (PARTITION BY line_id, is_answer, target) AS is_first
        FROM resolved
    )
    GROUP BY ALL
)
SELECT line_id, concept_uuid, coalesce(array_to_string(answers, ','), '') AS answer_uuids,
    coalesce(array_to_string(members, ','), '') AS member_uuids, unresolved,
    nullif(json_merge_patch('{}', to_json({answers: answers, setMembers: members}))::VARCHAR, '{}') AS payload
FROM linked
