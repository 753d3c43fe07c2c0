-- Pairwise correlation of the zones in each market.
SELECT a.market_id, a.zone AS zone_a, b.zone AS zone_b,
    count(a.price + b.price) AS n, pearson(a.price, b.price) AS corr
FROM zone_prices a JOIN zone_prices b USING (row_id)
GROUP BY ALL
