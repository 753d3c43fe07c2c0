-- Starts and ends that are present but are not times.
SELECT dataset, row_id, column_name, area_id, raw_text
FROM dataset_rows UNPIVOT (raw_text FOR column_name IN (start_date, end_date))
WHERE read_time(raw_text) IS NULL
