-- The energy cells of the exports that use a decimal comma.
WITH starts AS (
    SELECT file_id, line_no, first(as_time ORDER BY column_no) AS start_ts
    FROM export_cells
    WHERE trim(raw_name, ' ') = 'Start date'
    GROUP BY ALL
)
SELECT file_id, line_no, column_no, trim(raw_name, ' ') AS measure, start_ts,
    CASE WHEN regexp_full_match(cell, ' *[+-]?\d+(,\d+)? *')
        THEN replace(cell, ',', '.')::DOUBLE END AS mwh
FROM export_cells LEFT JOIN starts USING (file_id, line_no)
WHERE folder = 'decimal_comma' AND contains(raw_name, '[MWh]')
