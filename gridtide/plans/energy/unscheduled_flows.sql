-- Physical against scheduled net flow per area, day and border.
WITH both_tables AS (
    SELECT 'physical' AS side, * FROM latest_physical_flows
    UNION ALL SELECT 'scheduled', * FROM latest_scheduled_exchanges
), nets AS (
    SELECT side, area_id, start_ts, split_part(way, '_', 1) AS border, sum(mwh) AS net
    FROM both_tables UNPIVOT (mwh FOR way IN (COLUMNS('port$')))
    GROUP BY ALL
    HAVING count(*) = 2
)
SELECT area_id, start_ts::DATE AS day, border, count(*) AS n,
    sum(p.net) AS physical_mwh, sum(s.net) AS scheduled_mwh,
    avg(abs(p.net - s.net)) AS mean_abs_deviation, max(abs(p.net - s.net)) AS max_abs_deviation
FROM nets p JOIN nets s USING (area_id, start_ts, border)
WHERE p.side = 'physical' AND s.side = 'scheduled'
GROUP BY ALL
