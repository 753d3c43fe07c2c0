-- Every pair of an actual and a forecast reading.
SELECT a.row_id AS actual_row_id, f.row_id AS forecast_row_id, area_id, start_ts,
    a.grid_load AS actual_load, f.grid_load AS forecast_load, a.grid_load - f.grid_load AS imbalance
FROM timed_actual_consumption a JOIN timed_forecast_consumption f USING (area_id, start_ts)
