-- The last known home-zone price of every row, and its changes.
WITH numbered AS (
    SELECT row_id, area_id, start_ts, germany AS price,
        row_number() OVER (PARTITION BY area_id ORDER BY start_ts, row_id) AS row_no
    FROM timed_day_ahead_prices
), carried AS (
    SELECT own.*, known.price AS filled, own.row_no - known.row_no AS rows_carried
    FROM numbered own
    ASOF LEFT JOIN (FROM numbered WHERE price IS NOT NULL) known
        ON own.area_id = known.area_id AND own.row_no >= known.row_no
)
SELECT * EXCLUDE (row_no),
    100 * (filled / nullif(lag(filled, 1) OVER series, 0) - 1) AS change_1,
    100 * (filled / nullif(lag(filled, 24) OVER series, 0) - 1) AS change_24
FROM carried
WINDOW series AS (PARTITION BY area_id ORDER BY row_no)
