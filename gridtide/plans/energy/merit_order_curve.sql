-- The mean price in each tenth of an area's hours, ordered by residual load.
WITH ranked AS (
    SELECT area_id, germany, residual_load,
        (row_number() OVER (PARTITION BY area_id ORDER BY residual_load, start_ts) - 1) * 10
            // count(*) OVER (PARTITION BY area_id) AS tenth
    FROM latest_day_ahead_prices JOIN latest_actual_consumption USING (area_id, start_ts)
    WHERE germany IS NOT NULL AND residual_load IS NOT NULL
)
SELECT area_id, tenth::INT + 1 AS step, count(*) AS n,
    min(residual_load) AS min_load, max(residual_load) AS max_load,
    avg(germany) AS mean_price, avg((germany < 0)::INT) AS negative_share
FROM ranked
GROUP BY ALL
