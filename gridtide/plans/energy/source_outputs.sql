-- One row per current generation row and source that has a value.
SELECT market_id, area_id, start_ts, source, mwh
FROM latest_actual_generation UNPIVOT (mwh FOR source IN (
    COLUMNS(* EXCLUDE (row_id, market_id, area_id, received_at, start_ts, end_ts, total))))
