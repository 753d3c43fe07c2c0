-- The daily table made from filled and scaled datasets.
SELECT area_id, period, germany, avg_price, forecast_total, generation_imbalance,
    consumption_imbalance, mean_24, mean_168, volatility_24, change_24
FROM market_periods
WHERE is_scaled AND grain = 'day'
