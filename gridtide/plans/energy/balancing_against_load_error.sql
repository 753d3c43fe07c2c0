-- Net upward balancing energy against the error of the load forecast.
WITH quarter_hours AS (
    SELECT area_id, start_ts, volume_up - volume_down AS net_up
    FROM timed_balancing_energy
    WHERE end_ts = start_ts + INTERVAL 15 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY area_id, start_ts ORDER BY received_at DESC, row_id DESC) = 1
), pairs AS (
    SELECT area_id, start_ts, net_up, a.grid_load - f.grid_load AS miss
    FROM quarter_hours
    JOIN latest_actual_consumption a USING (area_id, start_ts)
    JOIN latest_forecast_consumption f USING (area_id, start_ts)
)
SELECT area_id, date_trunc('month', start_ts)::DATE AS month, count(net_up + miss) AS n,
    regr_avgx(net_up, miss) AS mean_error, regr_avgy(net_up, miss) AS mean_net_up,
    pearson(net_up, miss) AS corr, line_slope(net_up, miss) AS slope
FROM pairs
GROUP BY ALL
