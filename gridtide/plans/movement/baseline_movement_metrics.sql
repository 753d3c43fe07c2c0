-- The five scores of the naive hourly predictors.
WITH guesses AS (
    SELECT area_id, label AS y,
        lag(label, 1, 0) OVER series AS previous_hour,
        lag(label, 24, 0) OVER series AS previous_day,
        round_even((previous_hour + previous_day) / 2, 0)::INT AS ensemble
    FROM movement_labels
    WHERE grain = 'hour'
    WINDOW series AS (PARTITION BY area_id ORDER BY period)
)
SELECT area_id, predictor, count(*) AS n, avg((y = p)::INT) AS accuracy,
    avg(abs(y - p)) AS mae, sqrt(avg((y - p) ** 2)) AS rmse,
    if(min(y) = max(y), 0, 1 - abs(stddev_pop(y) - stddev_pop(p)) / stddev_pop(y))
        AS volatility_capture,
    coalesce(avg((p > 0.15)::INT) FILTER (y > 0.15), 0) AS extreme_accuracy
FROM guesses UNPIVOT (p FOR predictor IN (previous_hour, previous_day, ensemble))
GROUP BY ALL
