-- The headline columns of the hourly, daily and weekly tables.
SELECT * EXCLUDE (is_scaled) FROM market_periods WHERE NOT is_scaled
