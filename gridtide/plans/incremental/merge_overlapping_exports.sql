-- The newest number for every reading in the raw exports.
SELECT area_id, regexp_replace(file_name, '(?s)_\d.*', '') AS dataset, measure, start_ts,
    last(value ORDER BY received_at, file_id, line_no) AS value,
    last(file_id ORDER BY received_at, file_id) AS file_id,
    count(DISTINCT file_id) AS n_files, min(value) < max(value) AS was_revised
FROM load_raw_readings JOIN export_grids USING (file_id, area_id)
WHERE value IS NOT NULL
GROUP BY ALL
