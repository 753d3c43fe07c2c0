-- Each other zone against the home zone, over all price rows.
SELECT home.market_id, zone, count(price + germany) AS n, pearson(price, germany) AS corr,
    line_slope(price, germany) AS slope,
    regr_avgy(price, germany) - slope * regr_avgx(price, germany) AS intercept
FROM typed_day_ahead_prices home JOIN zone_prices USING (row_id)
WHERE zone <> 'germany'
GROUP BY home.market_id, zone
