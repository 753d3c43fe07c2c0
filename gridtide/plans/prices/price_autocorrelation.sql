-- Correlation of the home-zone price with itself some clock hours earlier.
WITH later AS (
    SELECT market_id, area_id, start_ts, germany,
        unnest(range(1, 25) || [48, 168])::INT AS lag_hours
    FROM latest_day_ahead_prices
)
SELECT later.market_id, lag_hours,
    count(later.germany + earlier.germany) AS n, pearson(later.germany, earlier.germany) AS corr
FROM later LEFT JOIN latest_day_ahead_prices earlier
    ON earlier.area_id = later.area_id AND earlier.start_ts = later.start_ts - to_hours(lag_hours)
GROUP BY ALL
