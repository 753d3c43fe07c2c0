-- Whole-hour sums of load, generation and net export beside the price.
WITH readings AS (
    SELECT area_id, start_ts, grid_load AS load_mwh FROM latest_actual_consumption
    UNION ALL BY NAME SELECT area_id, start_ts,
        total AS generation_mwh FROM latest_actual_generation
    UNION ALL BY NAME SELECT area_id, start_ts,
        net_export AS net_export_mwh FROM latest_physical_flows
), hours AS (
    SELECT area_id, date_trunc('hour', start_ts) AS hour_ts,
        CASE WHEN count(COLUMNS('_mwh')) = 4 THEN sum(COLUMNS('_mwh')) END
    FROM readings
    GROUP BY ALL
)
SELECT hours.*, generation_mwh - load_mwh - net_export_mwh AS balance_mwh, germany AS price
FROM hours LEFT JOIN latest_day_ahead_prices p ON p.area_id = hours.area_id AND p.start_ts = hour_ts
