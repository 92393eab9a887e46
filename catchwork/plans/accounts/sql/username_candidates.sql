WITH named AS (
    SELECT row_order, string_split(lower(trim(regexp_replace(full_name, $gap, ' ', 'g'))), ' ') AS words
    FROM roster_fuzzy
), chosen AS (
    SELECT row_order, if(
        len(words) = 3,
        [words[1][1] || words[3], words[1][1] || words[2][1] || words[3], words[1] || words[2] || words[3]],
        [words[1][1] || words[-1], words[1] || words[-1]]
    ) AS choices
    FROM named
    WHERE words[1] <> ''
)
SELECT row_order, generate_subscripts(choices, 1)::INTEGER AS choice_no, unnest(choices) AS candidate FROM chosen
