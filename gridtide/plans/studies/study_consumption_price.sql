-- Pairwise correlation of each area's prices and consumption.
WITH joined AS (
    SELECT area_id, [p.row_id, c.row_id] AS row_ids,
        p.* EXCLUDE (row_id, market_id, area_id, received_at, start_ts, end_ts),
        grid_load, residual_load, pumped_storage
    FROM timed_day_ahead_prices p JOIN timed_actual_consumption c USING (area_id, start_ts)
), cells AS (
    FROM joined UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (area_id, row_ids))))
)
SELECT area_id, a.measure AS measure_a, b.measure AS measure_b,
    count(a.value + b.value) AS n, pearson(a.value, b.value) AS corr
FROM cells a JOIN cells b USING (area_id, row_ids)
GROUP BY ALL
