-- The kept lines of the raw exports, as they are written out.
WITH rendered AS (
    SELECT *, CASE
        WHEN role <> 'time' THEN cell
        WHEN bool_and(as_time = date_trunc('day', as_time)) OVER (PARTITION BY file_id, column_no)
        THEN strftime(as_time, '%Y-%m-%d')
        ELSE strftime(as_time, '%Y-%m-%d %H:%M:%S') END AS text
    FROM export_cells
    WHERE folder = 'raw'
), lines AS (
    SELECT file_id, line_no,
        first(as_time ORDER BY column_no) FILTER (role = 'time') AS first_time,
        string_agg(
            if(regexp_matches(text, '[,"]'), '"' || replace(text, '"', '""') || '"',
                coalesce(text, '')),
            ',' ORDER BY column_no) AS csv_line
    FROM rendered
    GROUP BY ALL
    HAVING coalesce(bool_or(as_time IS NOT NULL) FILTER (role = 'time'), true)
)
SELECT file_id, line_no,
    row_number() OVER (
        PARTITION BY file_id ORDER BY first_time NULLS LAST, line_no) - 1 AS position,
    first_time, csv_line
FROM lines
