-- Hourly errors of the wind and solar forecasts per area and month.
WITH both_tables AS (
    SELECT 'actual' AS side, * FROM latest_actual_generation
    UNION ALL BY NAME SELECT 'forecast' AS side, * FROM latest_forecast_generation
), hours AS (
    SELECT side, area_id, date_trunc('hour', start_ts) AS hour_ts, source, sum(mwh) AS energy
    FROM both_tables UNPIVOT (mwh FOR source IN (wind_offshore, wind_onshore, photovoltaics))
    WHERE end_ts > start_ts
    GROUP BY ALL
    HAVING sum(date_diff('second', start_ts, end_ts)) = 3600
)
SELECT area_id, date_trunc('month', hour_ts)::DATE AS month, source, count(*) AS n_hours,
    sum(a.energy) AS actual_mwh, sum(f.energy) AS forecast_mwh, avg(a.energy - f.energy) AS bias,
    avg(abs(a.energy - f.energy)) AS mae, sqrt(avg((a.energy - f.energy) ** 2)) AS rmse
FROM hours a JOIN hours f USING (area_id, hour_ts, source)
WHERE a.side = 'actual' AND f.side = 'forecast'
GROUP BY ALL
