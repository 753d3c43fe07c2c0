-- The ten measures most correlated with each area's home-zone price.
WITH shared AS (
    SELECT area_id, start_ts, germany
    FROM latest_day_ahead_prices
    SEMI JOIN latest_actual_consumption USING (area_id, start_ts)
    SEMI JOIN latest_actual_generation USING (area_id, start_ts)
    SEMI JOIN latest_physical_flows USING (area_id, start_ts)
), candidates AS (
    SELECT 'actual_consumption' AS dataset, * FROM latest_actual_consumption
    UNION ALL BY NAME SELECT 'actual_generation' AS dataset, * FROM latest_actual_generation
    UNION ALL BY NAME SELECT 'physical_flows' AS dataset, * FROM latest_physical_flows
), cells AS (
    FROM candidates UNPIVOT (value FOR measure IN (
        COLUMNS(* EXCLUDE (dataset, row_id, market_id, area_id, received_at, start_ts, end_ts))))
), correlations AS (
    SELECT area_id, dataset, measure, count(germany) AS n, pearson(germany, value) AS corr
    FROM shared JOIN cells USING (area_id, start_ts)
    GROUP BY ALL
)
SELECT area_id,
    row_number() OVER (
        PARTITION BY area_id ORDER BY round(abs(corr), 9) DESC, dataset, measure)::INT AS top_rank,
    dataset, measure, n, corr, abs(corr) AS abs_corr
FROM correlations
WHERE corr IS NOT NULL
QUALIFY top_rank <= 10
