-- Where each export holds the columns that the jobs require.
WITH requirements(mark, required_name) AS (
    SELECT 'Day-ahead_prices', unnest(['Germany/Luxembourg', 'Belgium', 'France']) || ' [/MWh]'
    UNION ALL SELECT 'Actual_generation', 'Total [MWh]'
    UNION ALL SELECT 'physical_flows', border || unnest([' (export) [MWh]', ' (import) [MWh]'])
    FROM unnest(['Netherlands', 'France', 'Switzerland']) AS borders(border)
), found AS (
    SELECT file_id, required_name,
        min(column_no) FILTER (starts_with(clean_name, required_name)) AS column_no
    FROM export_grids
    JOIN requirements ON contains(file_name, mark)
    JOIN export_header_catalog USING (file_id)
    GROUP BY ALL
)
SELECT *, bool_and(column_no IS NOT NULL) OVER (PARTITION BY file_id) AS file_ok FROM found
