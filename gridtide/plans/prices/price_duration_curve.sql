-- The highest price that a given percentage of a year's hours reached.
WITH ranked AS (
    SELECT market_id, year(start_ts)::INT AS year, germany AS price, count(*) OVER own AS n,
        row_number() OVER (own ORDER BY germany DESC) AS rank
    FROM latest_day_ahead_prices
    WHERE germany IS NOT NULL
    WINDOW own AS (PARTITION BY market_id, year(start_ts))
)
SELECT market_id, year, share::INT AS percent_of_hours, n, price
FROM ranked JOIN range(1, 101) AS shares(share) ON rank = (share * n + 99) // 100
