-- The records of the concept files with their stripped cells; a cell is null where the file lacks the column.
WITH split AS (
    SELECT *,
        rtrim(if(line_no = 0, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), chr(13) || chr(10)) AS record,
        CASE WHEN regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",\r\n][^,\r\n]*|))+') THEN [
            if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] END AS cells
    FROM concept_lines
), headers AS (
    SELECT file_name, cells AS header FROM split WHERE line_no = 0
)
SELECT line_id, coalesce(len(cells) = len(header) AND list_has_all(header, ['Name', 'Description']), false) AS accepted,
    trim(cells[list_position(header, 'Name')], $white_space) AS concept_name,
    trim(cells[list_position(header, 'Description')], $white_space) AS description,
    trim(cells[list_position(header, 'Class')], $white_space) AS concept_class,
    trim(cells[list_position(header, 'Datatype')], $white_space) AS datatype, file_name,
    cells[list_position(header, 'Answers')] AS answers, cells[list_position(header, 'Set Members')] AS set_members
FROM split LEFT JOIN headers USING (file_name)
WHERE line_no <> 0 AND line_text <> ''
