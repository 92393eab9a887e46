WITH households AS (
    SELECT household_id, head_id, org_unit_name, lower(trim(regexp_replace(village, $gap, ' ', 'g'))) AS place,
        lower(trim(regexp_replace(head_name, $gap, ' ', 'g'))) AS head
    FROM registrations
    WHERE household_id IS NOT NULL
    QUALIFY row_order = max(row_order) OVER (PARTITION BY household_id)
), alphabet AS (
    SELECT list(DISTINCT letter) AS letters FROM (SELECT unnest(string_split(head, '')) AS letter FROM households)
), recoded AS (
    -- levenshtein() counts bytes, so each character is given one byte.
    SELECT households.*,
        array_to_string([chr(list_position(letters, letter)) FOR letter IN string_split(head, '')], '') AS code
    FROM households, alphabet
    WHERE place <> '' AND head <> ''
)
SELECT a.household_id AS household_a, b.household_id AS household_b,
    if(abs(len(a.code) - len(b.code)) <= 2, levenshtein(a.code, b.code), 3)::INTEGER AS distance,
    coalesce(a.head_id = b.head_id, false) AS same_head_id
FROM recoded AS a JOIN recoded AS b USING (org_unit_name, place)
WHERE a.household_id < b.household_id AND distance <= 2
