-- Errors of the load forecast per market and hour of the day.
WITH errors AS (
    SELECT a.market_id, hour(start_ts)::INT AS hour_of_day, a.grid_load AS actual,
        a.grid_load - f.grid_load AS miss
    FROM latest_actual_consumption a JOIN latest_forecast_consumption f USING (area_id, start_ts)
    WHERE miss IS NOT NULL
)
SELECT market_id, hour_of_day, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse, sum(abs(miss)) / nullif(sum(abs(actual)), 0) AS relative_error
FROM errors
GROUP BY ALL
