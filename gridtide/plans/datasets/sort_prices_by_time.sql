-- Each market's price rows, numbered in time order.
SELECT row_id, market_id, area_id, start_ts, end_ts,
    row_number() OVER (
        PARTITION BY market_id ORDER BY start_ts NULLS LAST, area_id, row_id) - 1 AS position
FROM typed_day_ahead_prices
WHERE start_ts IS NOT NULL OR end_ts IS NOT NULL
