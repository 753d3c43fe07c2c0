-- What became of each raw export.
SELECT file_id,
    CASE WHEN status <> 'sound' THEN status WHEN count(line_no) = 0 THEN 'empty' ELSE 'written' END
        AS status,
    count(line_no) AS lines_written,
    if(status = 'sound', any_value(len(body)) - count(line_no), 0) AS lines_dropped,
    min(first_time) AS min_time, max(first_time) AS max_time
FROM export_grids LEFT JOIN refine_exports USING (file_id)
WHERE folder = 'raw'
GROUP BY file_id, export_grids.status
