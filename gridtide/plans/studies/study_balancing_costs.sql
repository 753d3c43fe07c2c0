-- Pairwise correlation of prices, balancing energy and costs. One blank row keeps the matrix
-- whole when nothing joins.
WITH joined AS (
    SELECT [p.row_id, b.row_id, c.row_id] AS row_ids,
        p.* EXCLUDE (row_id, market_id, area_id, received_at, start_ts, end_ts),
        volume_up, volume_down, balancing_price, net_income,
        balancing_services, network_security, countertrading
    FROM timed_day_ahead_prices p
    JOIN timed_balancing_energy b USING (area_id, start_ts)
    JOIN timed_operator_costs c USING (area_id, start_ts)
    UNION ALL BY NAME SELECT []::BIGINT[] AS row_ids
), cells AS (
    FROM joined UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_ids))))
)
SELECT a.measure AS measure_a, b.measure AS measure_b,
    count(a.value + b.value) AS n, pearson(a.value, b.value) AS corr
FROM cells a JOIN cells b USING (row_ids)
GROUP BY ALL
