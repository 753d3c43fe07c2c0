-- Rolling features of the all-zone mean price.
WITH means AS (
    SELECT row_id, area_id, start_ts, avg(price) AS avg_price
    FROM zone_prices
    WHERE start_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    avg(avg_price) OVER (series ROWS 23 PRECEDING) AS mean_24,
    avg(avg_price) OVER (series ROWS 167 PRECEDING) AS mean_168,
    CASE WHEN count(avg_price) OVER (
        series ROWS 23 PRECEDING) = 24 THEN mean_24 END AS full_mean_24,
    stddev_samp(avg_price) OVER (series ROWS 23 PRECEDING) AS volatility_24,
    lag(avg_price, 1) OVER series AS lag_1,
    lag(avg_price, 24) OVER series AS lag_24,
    avg_price - lag_1 AS price_diff
FROM means
WINDOW series AS (PARTITION BY area_id ORDER BY start_ts, row_id)
