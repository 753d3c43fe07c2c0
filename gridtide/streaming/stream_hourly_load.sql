-- Hourly load over all readings.
SELECT area_id, date_trunc('hour', start_ts) AS hour_ts, count(*) AS n_rows,
    count(grid_load) AS n_values, avg(grid_load) AS mean_load, max(grid_load) AS peak_load,
    avg(residual_load) AS mean_residual
FROM timed_actual_consumption
GROUP BY ALL
