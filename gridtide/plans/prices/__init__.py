"""Day-ahead price reports and forecasting."""

from gridtide.plans.prices.forecast import forecast_day_ahead_prices
from gridtide.plans.prices.history import (
    forward_fill_prices,
    negative_price_spells,
    price_autocorrelation,
    price_spikes,
    price_window_features,
)
from gridtide.plans.prices.levels import (
    approx_price_quantiles,
    market_price_index,
    price_duration_curve,
    zone_price_spreads,
)

__all__ = [
    "approx_price_quantiles",
    "forecast_day_ahead_prices",
    "forward_fill_prices",
    "market_price_index",
    "negative_price_spells",
    "price_autocorrelation",
    "price_duration_curve",
    "price_spikes",
    "price_window_features",
    "zone_price_spreads",
]
