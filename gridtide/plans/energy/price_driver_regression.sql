-- Least squares of the price on four measures, by making each orthogonal to those before it.
WITH complete AS (
    SELECT area_id, germany AS y,
        grid_load AS x1, wind_onshore AS x2, photovoltaics AS x3, net_export AS x4
    FROM latest_day_ahead_prices
    JOIN latest_actual_consumption USING (area_id, start_ts)
    JOIN latest_actual_generation USING (area_id, start_ts)
    JOIN latest_physical_flows USING (area_id, start_ts)
    WHERE y + x1 + x2 + x3 + x4 IS NOT NULL
), second_freed AS (
    SELECT *, x2 - regr_slope(x2, x1) OVER (PARTITION BY area_id) * x1 AS e2 FROM complete
), third_freed AS (
    SELECT *, x3 - regr_slope(x3, x1) OVER own * x1 - regr_slope(x3, e2) OVER own * e2 AS e3
    FROM second_freed
    WINDOW own AS (PARTITION BY area_id)
), fourth_freed AS (
    SELECT *, x4 - regr_slope(x4, x1) OVER own * x1 - regr_slope(x4, e2) OVER own * e2
        - regr_slope(x4, e3) OVER own * e3 AS e4
    FROM third_freed
    WINDOW own AS (PARTITION BY area_id)
), parts AS (
    SELECT area_id, [avg(x1), avg(x2), avg(x3), avg(x4)] AS means, avg(y) AS mean_y,
        [regr_slope(y, x1), regr_slope(y, e2), regr_slope(y, e3), regr_slope(y, e4)] AS g,
        regr_slope(x2, x1) AS a21, regr_slope(x3, x1) AS a31, regr_slope(x3, e2) AS a32,
        regr_slope(x4, x1) AS a41, regr_slope(x4, e2) AS a42, regr_slope(x4, e3) AS a43,
        regr_r2(y, x1) + regr_r2(y, e2) + regr_r2(y, e3) + regr_r2(y, e4) AS r_squared
    FROM fourth_freed
    WHERE isfinite(e4)
    GROUP BY area_id
    HAVING count(*) >= 30 AND min(y) < max(y)
        AND min(x1) < max(x1) AND min(x2) < max(x2) AND min(x3) < max(x3) AND min(x4) < max(x4)
        AND var_pop(e2) * var_pop(e3) * var_pop(e4)
            >= 1e-6 * var_pop(x2) * var_pop(x3) * var_pop(x4)
), solved AS (
    SELECT *, g[4] AS b4, g[3] - a43 * b4 AS b3, g[2] - a32 * b3 - a42 * b4 AS b2,
        g[1] - a21 * b2 - a31 * b3 - a41 * b4 AS b1
    FROM parts
)
SELECT area_id, n,
    mean_y - b1 * means[1] - b2 * means[2] - b3 * means[3] - b4 * means[4] AS intercept,
    b1 AS b_grid_load, b2 AS b_wind_onshore, b3 AS b_photovoltaics, b4 AS b_net_export, r_squared
FROM (SELECT area_id, count(*) AS n FROM complete GROUP BY ALL) LEFT JOIN solved USING (area_id)
