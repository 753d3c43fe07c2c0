-- Each export file once, with its status, its header and the cells of its data lines.
WITH files AS (
    SELECT * EXCLUDE (content), count(*) AS sightings,
        list_filter(
            regexp_split_to_array(regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), '\r?\n'),
            lambda line: line <> '') AS texts
    FROM export_files
    GROUP BY ALL
), grids AS (
    SELECT *, list_transform(texts, lambda line: CASE
        WHEN folder = 'raw' THEN string_split(line, ';')
        ELSE list_transform(
            regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1),
            lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell))
        END) AS grid
    FROM files
)
SELECT * EXCLUDE (texts, grid), grid[1] AS header, grid[2:] AS body, CASE
    WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
    WHEN len(texts) = 0
        OR list_max(list_transform(grid, lambda cells: len(cells))) > len(grid[1])
        OR folder <> 'raw' AND list_bool_or(list_transform(
            texts, lambda line: (len(line) - len(replace(line, '"', ''))) % 2 = 1))
    THEN 'broken'
    ELSE 'sound' END AS status
FROM grids
