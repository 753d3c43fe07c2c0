-- Exports and imports over three borders, in long form.
SELECT row_id, split_part(way, '_', 1) AS border, split_part(way, '_', 2) AS direction,
    area_id, start_ts, mwh
FROM timed_physical_flows UNPIVOT INCLUDE NULLS (mwh FOR way IN (
    netherlands_export, netherlands_import, france_export, france_import,
    switzerland_export, switzerland_import))
