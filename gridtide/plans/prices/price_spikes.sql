-- Prices more than four deviations from the 168 before them.
WITH baselines AS (
    SELECT area_id, start_ts, germany AS price, count(*) OVER earlier AS baseline_n,
        avg(germany) OVER earlier AS baseline_mean, stddev_samp(germany) OVER earlier AS baseline_sd
    FROM latest_day_ahead_prices
    WHERE germany IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY area_id ORDER BY start_ts ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
    QUALIFY min(germany) OVER earlier < max(germany) OVER earlier
)
SELECT *, (price - baseline_mean) / baseline_sd AS z_score
FROM baselines
WHERE baseline_n >= 24 AND abs(z_score) > 4
