-- Every data cell of every sound export, beside its header.
WITH lines AS (
    SELECT file_id, area_id, folder, generate_subscripts(body, 1) AS line_no, unnest(body) AS cells
    FROM export_grids
    WHERE status = 'sound'
), picked AS (
    SELECT * EXCLUDE (cells), nullif(cells[column_no], '') AS cell
    FROM lines JOIN export_header_catalog USING (file_id)
)
SELECT *, read_time(cell) AS as_time, read_number(cell) AS as_number,
    cell IS NULL OR trim(cell, ' ') = '-' AS is_gap
FROM picked
