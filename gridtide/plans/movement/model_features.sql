-- The classifiers' features, with 0 for whatever is undefined.
WITH sized AS (
    SELECT *, CASE grain WHEN 'hour' THEN 24 WHEN 'day' THEN 7 ELSE 4 END AS size FROM basket_moves
)
SELECT area_id, grain, period,
    if(count(basket) OVER frame = size, avg(basket) OVER frame, 0) AS rolling_mean,
    coalesce(100 * (known / nullif(previous, 0) - 1), 0) AS price_change,
    coalesce(lag(basket) OVER (PARTITION BY area_id, grain ORDER BY period), 0) AS lag_1,
    label
FROM sized
WINDOW frame AS (PARTITION BY area_id, grain ORDER BY period ROWS size - 1 PRECEDING)
