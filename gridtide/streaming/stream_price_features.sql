-- Rolling features of the latest home-zone prices.
SELECT area_id, start_ts, germany AS price,
    avg(germany) OVER (series ROWS 23 PRECEDING) AS mean_24,
    avg(germany) OVER (series ROWS 167 PRECEDING) AS mean_168,
    stddev_samp(germany) OVER (series ROWS 23 PRECEDING) AS volatility_24,
    lag(germany, 1) OVER series AS lag_1,
    lag(germany, 24) OVER series AS lag_24
FROM latest_day_ahead_prices
WINDOW series AS (PARTITION BY area_id ORDER BY start_ts)
