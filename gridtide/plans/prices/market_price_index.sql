-- The hourly mean home-zone price of each market and of the system, with rolling features.
WITH scoped AS (
    SELECT scope, if(scope = 'market', market_id, 0) AS market_id,
        date_trunc('hour', start_ts) AS hour_ts, germany
    FROM latest_day_ahead_prices, unnest(['market', 'system']) AS scopes(scope)
), grid AS (
    SELECT scope, market_id,
        unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM scoped
    GROUP BY scope, market_id
), hours AS (
    SELECT scope, market_id, hour_ts, count(germany) AS n, avg(germany) AS price
    FROM grid LEFT JOIN scoped USING (scope, market_id, hour_ts)
    GROUP BY ALL
)
SELECT *,
    avg(price) OVER (series ROWS 23 PRECEDING) AS mean_24h,
    avg(price) OVER (series ROWS 167 PRECEDING) AS mean_168h,
    stddev_samp(price) OVER (series ROWS 23 PRECEDING) AS volatility_24h,
    lag(price, 24) OVER series AS lag_24h
FROM hours
WINDOW series AS (PARTITION BY scope, market_id ORDER BY hour_ts)
