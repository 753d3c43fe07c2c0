-- Each month's distribution against the training data's, compared at every value of either.
WITH observed AS (
    SELECT feature, round(value, 6) + 0 AS value,
        CASE WHEN period >= '2024-07-01' THEN date_trunc('month', period)::DATE END AS month
    FROM (UNPIVOT model_features ON rolling_mean, price_change, lag_1 INTO NAME feature VALUE value)
    WHERE grain = 'hour'
), paired AS (
    SELECT feature, month, value, false AS is_training FROM observed WHERE month IS NOT NULL
    UNION ALL
    SELECT feature, later.month, value, true
    FROM observed, (SELECT DISTINCT month FROM observed WHERE month IS NOT NULL) AS later
    WHERE observed.month IS NULL
), shares AS (
    SELECT *,
        count(*) FILTER (is_training) OVER upto
            / nullif(count(*) FILTER (is_training) OVER whole, 0)
        - count(*) FILTER (NOT is_training) OVER upto / count(*) FILTER (NOT is_training) OVER whole
            AS gap,
        min(value) FILTER (is_training) OVER whole AS low,
        max(value) FILTER (is_training) OVER whole AS high
    FROM paired
    WINDOW whole AS (PARTITION BY feature, month), upto AS (whole ORDER BY value)
)
SELECT feature, month, count(*) FILTER (is_training) AS n_train,
    count(*) FILTER (NOT is_training) AS n,
    sum((value < low)::INT)::BIGINT AS n_below, sum((value > high)::INT)::BIGINT AS n_above,
    max(abs(gap)) AS distance
FROM shares
GROUP BY ALL
