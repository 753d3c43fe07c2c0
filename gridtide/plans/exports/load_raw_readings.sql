-- One row per measure and timed line of the raw exports.
WITH cells AS (SELECT * FROM export_cells WHERE folder = 'raw' AND NOT is_repeat)
SELECT file_id, line_no, reading.clean_name AS measure, reading.area_id,
    started.as_time AS start_ts,
    reading.as_number AS value, reading.as_number IS NULL AND NOT reading.is_gap AS is_junk
FROM cells AS reading JOIN cells AS started USING (file_id, line_no)
WHERE contains(reading.clean_name, '[')
    AND started.clean_name = 'Start date' AND started.as_time IS NOT NULL
