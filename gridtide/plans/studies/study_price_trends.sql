-- The mean home-zone price by hour of the day and by ISO week.
SELECT market_id, kind, if(kind = 'hour', hour(start_ts), week(start_ts))::INT AS bucket,
    count(*) AS n, avg(germany) AS mean_price
FROM timed_day_ahead_prices, unnest(['hour', 'week']) AS kinds(kind)
WHERE germany IS NOT NULL
GROUP BY ALL
