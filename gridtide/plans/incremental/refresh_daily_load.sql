-- Daily load from the latest reading of every quarter-hour.
SELECT area_id, start_ts::DATE AS day, count(*) AS n_starts, count(grid_load) AS n_values,
    avg(grid_load) AS mean_load, max(grid_load) AS peak_load, max(received_at) AS last_received
FROM latest_actual_consumption
GROUP BY ALL
