-- How late the intervals of the price, load, generation and flow series arrive.
WITH intervals AS (
    SELECT dataset, market_id, area_id, start_ts, count(*) AS n,
        min(date_diff('second', start_ts, received_at)) / 3600 AS first_delay,
        max(date_diff('second', start_ts, received_at)) / 3600 AS last_delay
    FROM (
        SELECT 'day_ahead_prices' AS dataset, * FROM timed_day_ahead_prices
        UNION ALL BY NAME SELECT 'actual_consumption' AS dataset, * FROM timed_actual_consumption
        UNION ALL BY NAME SELECT 'actual_generation' AS dataset, * FROM timed_actual_generation
        UNION ALL BY NAME SELECT 'physical_flows' AS dataset, * FROM timed_physical_flows)
    GROUP BY ALL
)
SELECT dataset, market_id, count(*) AS n_intervals,
    count(*) FILTER (first_delay > 24) AS n_over_a_day_late,
    count(*) FILTER (n > 1) AS n_redelivered,
    avg(first_delay) AS mean_first_delay, max(last_delay) AS max_last_delay
FROM intervals
GROUP BY ALL
