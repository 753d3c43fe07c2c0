-- The seven market datasets side by side.
SELECT area_id, start_ts,
    p.* EXCLUDE (market_id, area_id, received_at, start_ts, end_ts),
    c.row_id AS row_id_consumption, c.grid_load, c.residual_load, c.pumped_storage,
    COLUMNS(fc.* EXCLUDE (market_id, area_id, received_at, start_ts, end_ts))
        AS '\0_forecast_consumption',
    g.* EXCLUDE (market_id, area_id, received_at, start_ts, end_ts)
        RENAME (row_id AS row_id_generation, pumped_storage AS pumped_storage_generation),
    COLUMNS(fg.* EXCLUDE (market_id, area_id, received_at, start_ts, end_ts))
        AS '\0_forecast_generation',
    coalesce(fg.wind_offshore, 0) + coalesce(fg.wind_onshore, 0) + coalesce(fg.photovoltaics, 0)
        + coalesce(fg.other_renewable, 0) + coalesce(fg.other_conventional, 0) AS forecast_total,
    f.* EXCLUDE (market_id, area_id, received_at, start_ts, end_ts)
        RENAME (row_id AS row_id_cross_border),
    COLUMNS(s.* EXCLUDE (market_id, area_id, received_at, start_ts, end_ts))
        AS '\0_scheduled_exchanges',
    g.total - forecast_total AS generation_imbalance
FROM timed_day_ahead_prices p
JOIN timed_actual_consumption c USING (area_id, start_ts)
JOIN timed_forecast_consumption fc USING (area_id, start_ts)
JOIN timed_actual_generation g USING (area_id, start_ts)
JOIN timed_forecast_generation fg USING (area_id, start_ts)
JOIN timed_physical_flows f USING (area_id, start_ts)
JOIN timed_scheduled_exchanges s USING (area_id, start_ts)
