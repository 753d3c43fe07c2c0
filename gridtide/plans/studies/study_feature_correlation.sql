-- Correlation of each market's reported zones over its complete rows.
WITH reported AS (
    SELECT * FROM zone_prices QUALIFY count(price) OVER (PARTITION BY market_id, zone) > 0
), complete AS (
    SELECT row_id, market_id, zone,
        CASE WHEN bool_and(price IS NOT NULL) OVER (PARTITION BY row_id) THEN price END AS value
    FROM reported
), matrix AS (
    SELECT a.market_id, a.zone AS zone_a, b.zone AS zone_b,
        count(a.value) AS n, pearson(a.value, b.value) AS corr
    FROM complete a JOIN complete b USING (row_id)
    GROUP BY ALL
), ranks AS (
    SELECT market_id, zone_a, zone_b, row_number() OVER (
        PARTITION BY market_id ORDER BY round(abs(corr), 9) DESC NULLS LAST,
            zone_b)::INT AS top_rank
    FROM matrix
    WHERE zone_a = 'germany' AND zone_b <> 'germany'
    QUALIFY top_rank <= 10
)
SELECT matrix.*, abs(corr) AS abs_corr, top_rank
FROM matrix LEFT JOIN ranks USING (market_id, zone_a, zone_b)
