-- Every header cell of every sound export.
WITH cells AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS raw_name
    FROM export_grids
    WHERE status = 'sound'
), cleaned AS (
    SELECT *, regexp_replace(trim(raw_name, ' '), '[^\x00-\x7F]', '', 'g') AS clean_name FROM cells
)
SELECT *,
    CASE
        WHEN regexp_matches(lower(raw_name), 'date|time') THEN 'time'
        WHEN contains(clean_name, '/MWh') THEN 'price'
        WHEN contains(clean_name, '[MWh]') THEN 'energy'
        ELSE 'other' END AS role,
    CASE WHEN raw_name LIKE '%[%]%' THEN regexp_extract(raw_name, '\[([^\]]*)\]', 1) END AS unit,
    row_number() OVER (PARTITION BY file_id, clean_name ORDER BY column_no) > 1 AS is_repeat
FROM cleaned
