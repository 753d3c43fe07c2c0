-- The kinds of cell in every measure of every market.
WITH cells AS (
    SELECT dataset, market_id, entry.key AS measure, trim(entry.value, ' ') AS cell
    FROM (SELECT dataset, market_id, unnest(cells) AS entry FROM dataset_rows)
), kinds AS (
    SELECT *, read_number(cell) AS number, CASE
        WHEN cell IS NULL THEN 'null'
        WHEN cell = '-' THEN 'dash'
        WHEN number IS NOT NULL THEN 'number'
        WHEN regexp_full_match(lower(cell), '[+-]?(nan|inf|infinity)') THEN 'non-finite'
        ELSE 'junk' END AS kind
    FROM cells
)
SELECT dataset, market_id, measure,
    count(*) FILTER (kind = 'null') AS n_null,
    count(*) FILTER (kind = 'dash') AS n_dash,
    count(*) FILTER (kind = 'number') AS n_number,
    count(*) FILTER (kind = 'non-finite') AS n_non_finite,
    count(*) FILTER (kind = 'junk') AS n_junk,
    min(number) AS min_value, max(number) AS max_value
FROM kinds
GROUP BY ALL
