-- Each other zone's distance from the home zone, per market and month.
WITH spreads AS (
    SELECT home.market_id, date_trunc('month', home.start_ts)::DATE AS month, zone,
        price - germany AS spread
    FROM latest_day_ahead_prices home JOIN zone_prices USING (row_id)
    WHERE zone <> 'germany' AND spread IS NOT NULL
)
SELECT market_id, month, zone, count(*) AS n, avg(spread) AS mean_spread,
    median(spread) AS median_spread, stddev_samp(spread) AS sd_spread,
    max(abs(spread)) AS max_abs_spread, avg((spread = 0)::INT) AS equal_share
FROM spreads
GROUP BY ALL
