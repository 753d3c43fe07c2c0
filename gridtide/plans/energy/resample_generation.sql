-- Mean generation per hour, day and week.
WITH labelled AS (
    SELECT * EXCLUDE (market_id, received_at, start_ts, end_ts, label_shift),
        date_trunc(grain, start_ts) + label_shift AS period
    FROM timed_actual_generation, period_grains
), grid AS (
    SELECT area_id, grain, unnest(generate_series(min(period), max(period), step)) AS period
    FROM labelled
    GROUP BY area_id, grain, step
)
SELECT area_id, grain, period, count(row_id) AS n_rows,
    avg(COLUMNS(* EXCLUDE (area_id, grain, period, row_id, step)))
FROM grid LEFT JOIN labelled USING (area_id, grain, period)
GROUP BY ALL
