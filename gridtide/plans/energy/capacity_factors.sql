-- Monthly output of each source against that year's capacity.
WITH months AS (
    SELECT area_id, date_trunc('month', start_ts)::DATE AS month, source,
        count(*) AS n, sum(mwh) AS energy_mwh, date_trunc('year', start_ts) AS start_ts
    FROM source_outputs
    GROUP BY ALL
), capacities AS (
    FROM latest_installed_capacity UNPIVOT (capacity_mw FOR source IN (
        COLUMNS(* EXCLUDE (row_id, market_id, area_id, received_at, start_ts, end_ts))))
)
SELECT area_id, month, source, n, energy_mwh, capacity_mw,
    CASE WHEN capacity_mw > 0 THEN energy_mwh / (capacity_mw * 0.25 * n) END AS capacity_factor
FROM months LEFT JOIN capacities USING (area_id, source, start_ts)
