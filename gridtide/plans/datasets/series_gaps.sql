-- Neighbouring starts that lie more than one step apart.
WITH starts(dataset, step, area_id, resumes_at) AS (
    SELECT 'day_ahead_prices', 3600, area_id, start_ts FROM timed_day_ahead_prices
    UNION SELECT 'actual_consumption', 900, area_id, start_ts FROM timed_actual_consumption
    UNION SELECT 'actual_generation', 900, area_id, start_ts FROM timed_actual_generation
    UNION SELECT 'physical_flows', 900, area_id, start_ts FROM timed_physical_flows
), neighbours AS (
    SELECT *, lag(resumes_at) OVER (PARTITION BY dataset, area_id ORDER BY resumes_at) AS gap_after
    FROM starts
)
SELECT dataset, area_id, gap_after, resumes_at,
    ceil(date_diff('second', gap_after, resumes_at) / step)::BIGINT - 1 AS missing_steps
FROM neighbours
WHERE date_diff('second', gap_after, resumes_at) > step
