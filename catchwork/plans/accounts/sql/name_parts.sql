WITH named AS (
    SELECT row_order, full_name, string_split(trim(regexp_replace(full_name, $gap, ' ', 'g')), ' ') AS words
    FROM roster_fuzzy
)
SELECT row_order, full_name, words[1] AS first_name, words[-1] AS surname FROM named WHERE words[1] <> ''
