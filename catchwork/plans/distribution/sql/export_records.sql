-- The records of every file, with their outcome and, if they are usable, their typed columns.
WITH picked AS (
    SELECT line_id, folder, file_name, line_no, age, complete, len(cells) = len(header) AS fits, [
        if(cells[place] IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, cells[place])
        FOR place IN places
    ] AS texts
    FROM export_cells JOIN export_headers USING (folder, file_name)
    WHERE line_no <> 0 AND line_text <> ''
), judged AS (
    SELECT *, [
        if(regexp_full_match(cell, ' *-?[0-9]{1,15}(\.0+)? *'), try_cast(split_part(cell, '.', 1) AS BIGINT), NULL)
        FOR cell IN texts
    ] AS counts, CASE
        WHEN NOT complete THEN 'missing_columns'
        WHEN fits IS NOT TRUE THEN 'malformed'
        WHEN texts[7] IS NOT NULL AND counts[7] IS NULL THEN 'bad_members'
        ELSE 'ok' END AS outcome
    FROM picked
), usable AS (
    SELECT line_id, texts[1] AS org_unit_name, texts[2] AS created_by, texts[3] AS head_name, texts[4] AS head_id,
        texts[5] AS household_id, texts[6] AS village, counts[7] AS members, counts[8] AS nets_reported,
        texts[9] AS registration_type
    FROM judged
    WHERE outcome = 'ok'
)
SELECT line_id, folder, line_no, outcome, usable.* EXCLUDE (line_id), file_name, age,
    least(ceil(greatest(members, 0) / 2), 4)::BIGINT AS nets
FROM judged LEFT JOIN usable USING (line_id)
