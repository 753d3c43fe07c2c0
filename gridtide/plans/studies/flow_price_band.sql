-- Each area's line of price on net export, with its 95% band.
WITH pairs AS (
    SELECT area_id, net_export AS x, germany AS y
    FROM timed_day_ahead_prices JOIN timed_physical_flows USING (area_id, start_ts)
    WHERE x IS NOT NULL AND y IS NOT NULL
), lines AS (
    SELECT area_id, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        avg(x) AS mean_x, regr_sxx(y, x) AS sxx, min(x) AS low, max(x) AS high
    FROM pairs
    GROUP BY ALL
    HAVING n >= 3 AND low < high
), scatter AS (
    SELECT area_id, sqrt(sum((y - intercept - slope * x) ** 2) / (count(*) - 2)) AS s
    FROM pairs JOIN lines USING (area_id)
    GROUP BY ALL
), points AS (
    SELECT area_id, point_no::INT AS point_no, n, low + (high - low) * point_no / 99 AS x,
        intercept + slope * x AS fitted, 1.96 * s * sqrt(1 / n + (x - mean_x) ** 2 / sxx) AS margin
    FROM lines JOIN scatter USING (area_id), range(100) AS steps(point_no)
)
SELECT * EXCLUDE (margin), fitted - margin AS band_low, fitted + margin AS band_high FROM points
