-- The mean of the cells under price headers, per data line.
WITH cells AS (
    SELECT *, contains(clean_name, '/MWh') AS is_price
    FROM export_cells
    WHERE folder IN ('raw', 'refined') AND NOT is_repeat
)
SELECT file_id, line_no, area_id, max(as_time) FILTER (clean_name = 'Start date') AS start_ts,
    (count(*) FILTER (is_price))::INT AS n_columns,
    (count(as_number) FILTER (is_price))::INT AS n_prices,
    avg(as_number) FILTER (is_price) AS avg_price
FROM cells
GROUP BY ALL
HAVING n_columns > 0
