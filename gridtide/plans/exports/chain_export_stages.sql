-- The filled and scaled cells of the lines that refining keeps, without passing through files.
WITH cells AS (
    SELECT * FROM export_cells JOIN refine_exports USING (file_id, line_no) WHERE role <> 'time'
), statistics AS (
    SELECT file_id, column_no, bool_and(is_gap OR as_number IS NOT NULL) AS is_numeric,
        median(as_number) AS middle, min(as_number) AS low, max(as_number) AS high
    FROM cells
    GROUP BY ALL
), modes AS (
    SELECT file_id, column_no, first(cell ORDER BY n DESC, cell) AS commonest
    FROM (SELECT file_id, column_no, cell, count(*) AS n FROM cells WHERE NOT is_gap GROUP BY ALL)
    GROUP BY ALL
)
SELECT file_id, position, column_no, area_id, first_time, is_gap AS was_missing,
    CASE WHEN is_numeric THEN (coalesce(as_number, middle) - low) / nullif(high - low, 0) END
        AS scaled,
    CASE WHEN NOT is_numeric THEN if(is_gap, commonest, cell) END AS text_value
FROM cells JOIN statistics USING (file_id, column_no) LEFT JOIN modes USING (file_id, column_no)
