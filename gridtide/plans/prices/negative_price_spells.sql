-- Runs of consecutive hours with a negative price.
WITH negative AS (
    SELECT area_id, zone, start_ts, price, start_ts IS DISTINCT FROM
        lag(start_ts) OVER (
            PARTITION BY area_id, zone ORDER BY start_ts) + INTERVAL 1 HOUR AS begins
    FROM zone_prices SEMI JOIN latest_day_ahead_prices USING (row_id)
    WHERE price < 0
), spells AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY area_id, zone ORDER BY start_ts) AS spell
    FROM negative
)
SELECT area_id, zone, min(start_ts) AS first_start, max(start_ts) AS last_start,
    count(*) AS n_hours, min(price) AS min_price, avg(price) AS mean_price
FROM spells
GROUP BY area_id, zone, spell
