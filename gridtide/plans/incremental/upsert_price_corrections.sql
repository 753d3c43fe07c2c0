-- The latest delivery of every hour, and whether it arrived before or after the cut.
WITH histories AS (
    SELECT area_id, start_ts, count(*) AS versions, CASE
        WHEN bool_and(received_at < '2024-07-01') THEN 'kept'
        WHEN bool_or(received_at < '2024-07-01') THEN 'updated'
        ELSE 'inserted' END AS outcome
    FROM timed_day_ahead_prices
    GROUP BY ALL
)
SELECT area_id, start_ts, row_id, received_at, germany, belgium, france, versions, outcome
FROM latest_day_ahead_prices JOIN histories USING (area_id, start_ts)
