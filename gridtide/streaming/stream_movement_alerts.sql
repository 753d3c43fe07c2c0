-- The hours whose latest basket price moved more than 5% from the hour before.
WITH baskets AS (
    SELECT area_id, start_ts, list_avg([germany, belgium, france]) AS mean,
        if(abs(mean) <= 1e-9, 0, mean) AS basket
    FROM latest_day_ahead_prices
), moves AS (
    SELECT own.area_id, own.start_ts, own.basket, earlier.basket AS previous,
        own.basket / nullif(earlier.basket, 0) - 1 AS change
    FROM baskets own JOIN baskets earlier
        ON earlier.area_id = own.area_id AND earlier.start_ts = own.start_ts - INTERVAL 1 HOUR
)
SELECT area_id, start_ts, basket, previous, 100 * change AS change_pct, CASE
    WHEN change > 0.05 OR previous = 0 AND basket > 0 THEN 1
    WHEN change < -0.05 OR previous = 0 AND basket < 0 THEN 2 END AS label
FROM moves
WHERE label IS NOT NULL
