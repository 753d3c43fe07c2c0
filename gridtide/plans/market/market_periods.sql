-- The headline columns per period, from plain and from scaled values. Zones are the columns
-- whose name is a single word.
WITH filled AS (
    SELECT is_scaled, area_id, start_ts, row_ids, coalesce(
        COLUMNS(* EXCLUDE (is_scaled, area_id, start_ts, row_ids)),
        median(COLUMNS(* EXCLUDE (is_scaled, area_id, start_ts, row_ids)))
            OVER (PARTITION BY is_scaled, area_id))
    FROM market_inputs
), priced AS (
    SELECT *, list_avg(list_value(*COLUMNS('^[a-z]+$'))) AS avg_price FROM filled
), features AS (
    SELECT is_scaled, area_id, start_ts, germany, belgium, france, avg_price,
        forecast_total, generation_imbalance, grid_load - forecast_load AS consumption_imbalance,
        avg(avg_price) OVER (series ROWS 23 PRECEDING) AS mean_24,
        avg(avg_price) OVER (series ROWS 167 PRECEDING) AS mean_168,
        stddev_samp(avg_price) OVER (series ROWS 23 PRECEDING) AS volatility_24,
        lag(avg_price, 1) OVER series AS lag_1,
        lag(avg_price, 24) OVER series AS lag_24,
        avg_price - lag_1 AS price_diff,
        CASE WHEN abs(lag_1) > 1e-9 THEN 100 * (avg_price / lag_1 - 1) END AS change_1,
        CASE WHEN abs(lag_24) > 1e-9 THEN 100 * (avg_price / lag_24 - 1) END AS change_24
    FROM priced
    WINDOW series AS (PARTITION BY is_scaled, area_id ORDER BY start_ts, row_ids)
), labelled AS (
    SELECT * EXCLUDE (start_ts), date_trunc(grain, start_ts) + label_shift AS period
    FROM features, period_grains
), means AS (
    SELECT is_scaled, area_id, grain, period,
        avg(COLUMNS(* EXCLUDE (is_scaled, area_id, grain, period, step, label_shift)))
    FROM labelled
    GROUP BY ALL
), grid AS (
    SELECT is_scaled, area_id, grain,
        unnest(generate_series(min(period), max(period), step)) AS period
    FROM labelled
    GROUP BY is_scaled, area_id, grain, step
)
SELECT * FROM grid LEFT JOIN means USING (is_scaled, area_id, grain, period)
