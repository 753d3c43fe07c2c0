-- What each dataset holds once it is typed.
WITH names AS (
    SELECT unnest([
        'day_ahead_prices', 'actual_consumption', 'forecast_consumption', 'actual_generation',
        'forecast_generation', 'physical_flows', 'scheduled_exchanges', 'balancing_energy',
        'operator_costs', 'installed_capacity']) AS dataset
), parsed AS (
    SELECT dataset, row_id, area_id, read_time(start_date) AS start_ts,
        read_time(end_date) AS end_ts,
        coalesce(start_ts, end_ts) IS NOT NULL AS is_kept,
        list_count(list_transform(
            list_transform(cells, lambda entry: entry.value),
                lambda cell: read_number(cell))) AS numbers
    FROM dataset_rows
)
SELECT dataset, count(row_id) AS n_rows,
    count(row_id) - count(start_ts) AS missing_start,
    count(row_id) - count(end_ts) AS missing_end,
    count(*) FILTER (is_kept) AS kept_rows,
    count(DISTINCT area_id) FILTER (is_kept) AS n_areas,
    coalesce(sum(numbers) FILTER (is_kept), 0)::BIGINT AS n_numbers,
    min(start_ts) AS first_start, max(start_ts) AS last_start,
    count(*) FILTER (is_kept) = 0 AS is_empty
FROM names LEFT JOIN parsed USING (dataset)
GROUP BY dataset
