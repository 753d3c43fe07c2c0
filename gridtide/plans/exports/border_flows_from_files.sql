-- The six flows on each started line of the flow exports that have them all.
WITH flows AS (
    SELECT file_id, column_no, lower(split_part(required_name, ' ', 1)) AS border,
        regexp_extract(required_name, '..port') AS direction
    FROM required_columns_check
    WHERE contains(required_name, 'port)')
    QUALIFY count(column_no) OVER (PARTITION BY file_id) = 6
), starts AS (
    SELECT file_id, line_no, first(as_time ORDER BY column_no) AS start_ts
    FROM export_cells
    WHERE trim(raw_name, ' ') = 'Start date'
    GROUP BY ALL
)
SELECT file_id, line_no, border, direction, area_id, start_ts, CASE
    WHEN folder <> 'decimal_comma' THEN as_number
    WHEN regexp_full_match(cell, ' *[+-]?\d+(,\d+)? *') THEN replace(cell, ',', '.')::DOUBLE
    END AS mwh
FROM export_cells JOIN flows USING (file_id, column_no) JOIN starts USING (file_id, line_no)
WHERE start_ts IS NOT NULL
