-- What the headline columns are made from: the joined rows, plain and after scaling.
WITH prices AS (
    SELECT row_id, area_id, start_ts, (
        coalesce(COLUMNS('^[a-z]+$'), median(COLUMNS('^[a-z]+$')) OVER own)
        - min(COLUMNS('^[a-z]+$')) OVER own
    ) / nullif(max(COLUMNS('^[a-z]+$')) OVER own - min(COLUMNS('^[a-z]+$')) OVER own, 0)
    FROM typed_day_ahead_prices
    WHERE coalesce(start_ts, end_ts) IS NOT NULL
    WINDOW own AS (PARTITION BY area_id)
), other_cells(term, row_id, area_id, any_time, measure, value) AS (
    SELECT 'load', row_id, area_id, coalesce(start_ts, end_ts), '', grid_load
    FROM typed_actual_consumption
    UNION ALL SELECT 'forecast load', row_id, area_id, coalesce(start_ts, end_ts), '', grid_load
    FROM typed_forecast_consumption
    UNION ALL SELECT 'output', row_id, area_id, coalesce(start_ts, end_ts), '', total
    FROM typed_actual_generation
    UNION ALL SELECT 'forecast output', row_id, area_id, coalesce(start_ts, end_ts), measure, value
    FROM typed_forecast_generation UNPIVOT INCLUDE NULLS (value FOR measure IN (
        wind_offshore, wind_onshore, photovoltaics, other_renewable, other_conventional))
), scaled_cells AS (
    SELECT term, row_id, (coalesce(value, median(value) OVER own) - min(value) OVER own)
        / nullif(max(value) OVER own - min(value) OVER own, 0) AS scaled
    FROM other_cells
    WHERE any_time IS NOT NULL
    WINDOW own AS (PARTITION BY term, area_id, measure)
), terms AS (
    SELECT term, row_id, sum(scaled) AS value FROM scaled_cells GROUP BY ALL
), joined AS (
    SELECT *, [row_id, row_id_consumption, row_id_forecast_consumption, row_id_generation,
        row_id_forecast_generation, row_id_cross_border, row_id_scheduled_exchanges] AS row_ids
    FROM join_market_tables
)
SELECT false AS is_scaled, area_id, start_ts, row_ids,
    germany, belgium, france, netherlands, switzerland, austria,
    denmark, norway, sweden, poland, czechia, hungary,
    grid_load, grid_load_forecast_consumption AS forecast_load, forecast_total, generation_imbalance
FROM joined
UNION ALL
SELECT true, joined.area_id, joined.start_ts, row_ids, prices.* EXCLUDE (row_id, area_id, start_ts),
    c.value, fc.value, coalesce(fg.value, 0), g.value - coalesce(fg.value, 0)
FROM joined
JOIN prices ON prices.row_id = row_ids[1]
JOIN terms c ON c.row_id = row_ids[2] AND c.term = 'load'
JOIN terms fc ON fc.row_id = row_ids[3] AND fc.term = 'forecast load'
JOIN terms g ON g.row_id = row_ids[4] AND g.term = 'output'
JOIN terms fg ON fg.row_id = row_ids[5] AND fg.term = 'forecast output'
