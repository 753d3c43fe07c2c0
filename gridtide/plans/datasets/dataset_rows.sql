-- The rows of all ten datasets, each with its measure cells in a map.
WITH tagged(dataset, source) AS (
    SELECT 'day_ahead_prices', t::MAP(TEXT, TEXT) FROM day_ahead_prices t
    UNION ALL SELECT 'actual_consumption', t::MAP(TEXT, TEXT) FROM actual_consumption t
    UNION ALL SELECT 'forecast_consumption', t::MAP(TEXT, TEXT) FROM forecast_consumption t
    UNION ALL SELECT 'actual_generation', t::MAP(TEXT, TEXT) FROM actual_generation t
    UNION ALL SELECT 'forecast_generation', t::MAP(TEXT, TEXT) FROM forecast_generation t
    UNION ALL SELECT 'physical_flows', t::MAP(TEXT, TEXT) FROM physical_flows t
    UNION ALL SELECT 'scheduled_exchanges', t::MAP(TEXT, TEXT) FROM scheduled_exchanges t
    UNION ALL SELECT 'balancing_energy', t::MAP(TEXT, TEXT) FROM balancing_energy t
    UNION ALL SELECT 'operator_costs', t::MAP(TEXT, TEXT) FROM operator_costs t
    UNION ALL SELECT 'installed_capacity', t::MAP(TEXT, TEXT) FROM installed_capacity t
)
SELECT dataset, source['row_id']::BIGINT AS row_id,
    source['market_id']::BIGINT AS market_id, source['area_id']::BIGINT AS area_id,
    source['start_date'] AS start_date, source['end_date'] AS end_date,
    list_filter(map_entries(source), lambda entry: entry.key NOT IN (
        'row_id', 'market_id', 'area_id', 'start_date', 'end_date', 'received_at')) AS cells
FROM tagged
