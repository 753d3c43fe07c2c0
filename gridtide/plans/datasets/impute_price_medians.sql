-- Zone prices with each gap filled by the market's median.
WITH zones AS (
    SELECT * EXCLUDE (area_id, received_at, start_ts, end_ts) FROM typed_day_ahead_prices
), filled AS (
    SELECT row_id, market_id,
        coalesce(
            COLUMNS(* EXCLUDE (row_id, market_id)),
            median(COLUMNS(* EXCLUDE (row_id, market_id))) OVER (PARTITION BY market_id)),
        list_count(list_value(*COLUMNS(* EXCLUDE (row_id, market_id)))) AS n_given
    FROM zones
)
SELECT * EXCLUDE (n_given),
    (list_count(list_value(*COLUMNS(* EXCLUDE (row_id, market_id, n_given)))) - n_given)::INT
        AS n_filled
FROM filled
