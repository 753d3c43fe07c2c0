-- Whether each export can be processed, and how many of its lines would be kept.
WITH times AS (
    SELECT file_id, count(*) FILTER (as_time IS NULL) AS n_missing,
        count(DISTINCT line_no) FILTER (as_time IS NOT NULL) AS n_timed
    FROM export_cells
    WHERE role = 'time'
    GROUP BY ALL
), shapes AS (
    SELECT file_id, count(*)::INT AS n_columns,
        count(*) FILTER (role = 'time')::INT AS n_time_columns
    FROM export_header_catalog
    GROUP BY ALL
), counts AS (
    SELECT shapes.*, len(body) AS n_lines, coalesce(n_missing, 0) AS missing_times,
        if(n_time_columns = 0, len(body), coalesce(n_timed, 0)) AS kept_lines
    FROM shapes JOIN export_grids USING (file_id) LEFT JOIN times USING (file_id)
)
SELECT file_id, folder,
    CASE WHEN status <> 'sound' THEN status WHEN kept_lines = 0 THEN 'empty' ELSE 'ok' END
        AS status,
    sightings, n_columns, n_time_columns, n_lines, missing_times, kept_lines
FROM export_grids LEFT JOIN counts USING (file_id)
