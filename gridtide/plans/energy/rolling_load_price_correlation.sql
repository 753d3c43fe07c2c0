-- Correlation and slope of price on residual load over 168 pairs.
WITH pairs AS (
    SELECT area_id, start_ts, germany, residual_load,
        row_number() OVER (PARTITION BY area_id ORDER BY start_ts) AS pair_no
    FROM latest_day_ahead_prices JOIN latest_actual_consumption USING (area_id, start_ts)
    WHERE germany IS NOT NULL AND residual_load IS NOT NULL
), frames AS (
    SELECT own.area_id, own.start_ts, count(*) AS n,
        CASE WHEN count(*) >= 24 THEN pearson(past.germany, past.residual_load) END AS corr,
        regr_slope(past.germany, past.residual_load) AS steepness
    FROM pairs own JOIN pairs past
        ON past.area_id = own.area_id AND past.pair_no BETWEEN own.pair_no - 167 AND own.pair_no
    GROUP BY ALL
)
SELECT * EXCLUDE (steepness), CASE WHEN corr IS NOT NULL THEN steepness END AS slope FROM frames
