-- How many joined rows each price start gives rise to.
WITH fan_outs AS (
    SELECT area_id, start_ts, count(row_id) AS fan_out
    FROM (SELECT DISTINCT area_id, start_ts FROM timed_day_ahead_prices)
    LEFT JOIN join_market_tables USING (area_id, start_ts)
    GROUP BY ALL
)
SELECT area_id, count(*) AS price_starts,
    count(*) FILTER (fan_out >= 1) AS matched_starts,
    count(*) FILTER (fan_out > 1) AS inflated_starts,
    sum(fan_out)::BIGINT AS joined_rows, max(fan_out) AS max_fan_out
FROM fan_outs
GROUP BY ALL
