-- Every export line with its cells; null unless it is a valid CSV record.
SELECT *, rtrim(if(line_no = 0, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), chr(13) || chr(10)) AS record,
    CASE WHEN regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",\r\n][^,\r\n]*|))+') AND record <> '' THEN [
        if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] END AS cells
FROM export_lines
