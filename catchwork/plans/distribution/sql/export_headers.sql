-- Every file with its header, the place of each known column in it, and its rank among its folder's CSV files.
WITH files AS (
    SELECT folder, file_name, max(modified_at) AS modified_at, ends_with(file_name, '.csv') AS is_csv,
        coalesce(any_value(cells) FILTER (line_no = 0), []) AS header,
        count(*) FILTER (line_no <> 0 AND line_text <> '') AS records
    FROM export_cells
    GROUP BY folder, file_name
), known AS (
    SELECT *, [
        'Organisation unit name', 'Created by', 'Household head name', 'Household head identifier',
        'Household System ID', 'Village Name', 'ITN-HH-Registration - Number of household members',
        'LLIN-HR - Total Number of LLINs allocated or required (both households and schools)',
        'ITN-HH-Registration - Registration type'
    ] AS titles
    FROM files
), placed AS (
    SELECT *, [list_position(header, title) FOR title IN titles] AS places FROM known
)
SELECT *, places[1] + places[5] + places[7] IS NOT NULL AS complete,
    if(is_csv, row_number() OVER (PARTITION BY folder, is_csv ORDER BY modified_at DESC, file_name), NULL) AS age
FROM placed
