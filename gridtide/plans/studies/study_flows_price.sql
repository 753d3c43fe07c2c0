-- Price against physical net export: rolling means and each area's line.
WITH joined AS (
    SELECT p.row_id AS price_row_id, f.row_id AS flow_row_id, area_id, start_ts,
        germany AS price, net_export AS flow
    FROM timed_day_ahead_prices p JOIN timed_physical_flows f USING (area_id, start_ts)
    WHERE coalesce(
        germany, belgium, france, netherlands, switzerland, austria, denmark, norway, sweden,
        poland, czechia, hungary, net_export, netherlands_export, netherlands_import, france_export,
        france_import, switzerland_export, switzerland_import, austria_export, austria_import
    ) IS NOT NULL
), lines AS (
    SELECT area_id, count(price + flow) AS n, line_slope(price, flow) AS slope,
        regr_avgy(price, flow) - slope * regr_avgx(price, flow) AS intercept
    FROM joined
    GROUP BY area_id
)
SELECT joined.*, avg(price) OVER frame AS rolling_price, avg(flow) OVER frame AS rolling_flow,
    n, slope, intercept, intercept + slope * flow AS fitted
FROM joined JOIN lines USING (area_id)
WINDOW frame AS (
    PARTITION BY area_id ORDER BY start_ts, price_row_id, flow_row_id ROWS 23 PRECEDING)
