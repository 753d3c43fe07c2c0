-- The type of every export column, decided by all its cells.
WITH counts AS (
    SELECT file_id, column_no,
        count(*) FILTER (NOT is_gap) AS n_values,
        count(*) FILTER (is_gap) AS n_gaps,
        count(as_time) AS n_times,
        count(as_number) AS n_numbers,
        count(as_number) FILTER (NOT contains(cell, '.')) AS n_whole,
        count(as_number) FILTER (contains(cell, ',')) AS n_grouped
    FROM export_header_catalog LEFT JOIN export_cells USING (file_id, column_no)
    WHERE file_id IN (SELECT file_id FROM export_files WHERE folder <> 'decimal_comma')
    GROUP BY ALL
)
SELECT file_id, column_no,
    CASE n_values WHEN 0 THEN 'empty' WHEN n_times THEN 'timestamp' WHEN n_whole THEN 'integer'
        WHEN n_numbers THEN 'double' ELSE 'string' END AS inferred_type,
    n_values, n_gaps, n_grouped
FROM counts
