-- Each source's weekly share of output, and the price that it met.
WITH weeks AS (
    SELECT g.market_id, date_trunc('week', g.start_ts)::DATE + 6 AS week_end, source,
        sum(mwh) AS energy_mwh, coalesce(sum(mwh) FILTER (germany IS NOT NULL), 0) AS priced_mwh,
        sum(mwh * germany) AS revenue
    FROM source_outputs g LEFT JOIN latest_day_ahead_prices p
        ON p.area_id = g.area_id AND p.start_ts = date_trunc('hour', g.start_ts)
    GROUP BY ALL
)
SELECT market_id, week_end, source, energy_mwh,
    energy_mwh / nullif(sum(energy_mwh) OVER (PARTITION BY market_id, week_end), 0) AS share,
    priced_mwh, revenue / nullif(priced_mwh, 0) AS capture_price
FROM weeks
