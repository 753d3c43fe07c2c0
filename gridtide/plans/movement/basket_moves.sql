-- The basket price of every period, its last known value and the one before, and the label.
WITH labelled AS (
    SELECT *, date_trunc(grain, start_ts) + label_shift AS period
    FROM timed_day_ahead_prices, period_grains
), grid AS (
    SELECT area_id, grain, unnest(generate_series(min(period), max(period), step)) AS period
    FROM labelled
    GROUP BY area_id, grain, step
), baskets AS (
    SELECT area_id, grain, period, list_avg([avg(germany), avg(belgium), avg(france)]) AS basket
    FROM grid LEFT JOIN labelled USING (area_id, grain, period)
    GROUP BY ALL
), carried AS (
    SELECT *, last_value(if(abs(basket) <= 1e-9, 0, basket) IGNORE NULLS)
        OVER (PARTITION BY area_id, grain ORDER BY period) AS known
    FROM baskets
)
SELECT *, lag(known) OVER (PARTITION BY area_id, grain ORDER BY period) AS previous, CASE
    WHEN previous = 0 THEN CASE WHEN known > 0 THEN 1 WHEN known < 0 THEN 2 ELSE 0 END
    WHEN known / previous - 1 > 0.05 THEN 1
    WHEN known / previous - 1 < -0.05 THEN 2
    ELSE 0 END AS label
FROM carried
