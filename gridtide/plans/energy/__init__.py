"""Reports on load, generation and flows, and their effect on prices."""

from gridtide.plans.energy.balance import (
    hourly_energy_balance,
    monthly_costs_and_prices,
)
from gridtide.plans.energy.forecasts import (
    balancing_against_load_error,
    load_forecast_accuracy,
    renewable_forecast_accuracy,
    unscheduled_flows,
)
from gridtide.plans.energy.generation import (
    capacity_factors,
    generation_mix_value,
    resample_generation,
)
from gridtide.plans.energy.price_drivers import (
    merit_order_curve,
    price_driver_regression,
    rolling_load_price_correlation,
    top_price_drivers,
)

__all__ = [
    "balancing_against_load_error",
    "capacity_factors",
    "generation_mix_value",
    "hourly_energy_balance",
    "load_forecast_accuracy",
    "merit_order_curve",
    "monthly_costs_and_prices",
    "price_driver_regression",
    "renewable_forecast_accuracy",
    "resample_generation",
    "rolling_load_price_correlation",
    "top_price_drivers",
    "unscheduled_flows",
]
