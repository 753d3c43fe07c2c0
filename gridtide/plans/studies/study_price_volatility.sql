-- The deviation of the home-zone price over 24 rows.
SELECT row_id, area_id, start_ts, germany AS price,
    count(germany) OVER frame AS n, stddev_samp(germany) OVER frame AS volatility
FROM timed_day_ahead_prices
WINDOW frame AS (PARTITION BY area_id ORDER BY start_ts, row_id ROWS 23 PRECEDING)
