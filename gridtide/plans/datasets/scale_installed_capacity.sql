-- Installed capacity per source, filled and scaled within each area.
SELECT row_id, source, area_id, start_ts, coalesce(given, median(given) OVER own) AS mw,
    (coalesce(given, median(given) OVER own) - min(given) OVER own)
        / nullif(max(given) OVER own - min(given) OVER own, 0) AS scaled
FROM typed_installed_capacity UNPIVOT INCLUDE NULLS (
    given FOR source IN (
        COLUMNS(* EXCLUDE (row_id, market_id, area_id, received_at, start_ts, end_ts))))
WINDOW own AS (PARTITION BY area_id, source)
