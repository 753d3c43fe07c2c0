-- Monthly operator costs beside the month's prices and balancing energy.
WITH costs AS (
    SELECT area_id, start_ts, date_trunc('month', start_ts) AS month,
        list_sum([balancing_services, network_security, countertrading]) AS total_cost
    FROM latest_operator_costs
), prices AS (
    SELECT area_id, date_trunc('month', start_ts) AS month, count(germany) AS n,
        avg(germany) AS mean_price, stddev_samp(germany) AS sd_price
    FROM latest_day_ahead_prices
    GROUP BY ALL
), quarter_hours AS (
    SELECT * FROM timed_balancing_energy
    WHERE end_ts = start_ts + INTERVAL 15 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY area_id, start_ts ORDER BY received_at DESC, row_id DESC) = 1
), balancing AS (
    SELECT area_id, date_trunc('month', start_ts) AS month,
        sum(volume_up) AS up_mwh, sum(volume_down) AS down_mwh
    FROM quarter_hours
    GROUP BY ALL
)
SELECT area_id, start_ts, total_cost, coalesce(n, 0) AS n_prices, mean_price, sd_price, up_mwh,
    down_mwh
FROM costs LEFT JOIN prices USING (area_id, month) LEFT JOIN balancing USING (area_id, month)
