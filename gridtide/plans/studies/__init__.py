"""Exploratory studies. Each writes and returns the source table for a chart."""

from gridtide.plans.studies.correlations import (
    study_balancing_costs,
    study_consumption_price,
    study_feature_correlation,
    study_zone_correlation,
)
from gridtide.plans.studies.flow_fits import (
    bootstrap_exchange_band,
    flow_price_band,
    robust_flow_price_fit,
)
from gridtide.plans.studies.flows import (
    study_border_flows,
    study_exchanges_price,
    study_flows_price,
)
from gridtide.plans.studies.price_patterns import (
    study_price_trends,
    study_price_volatility,
)

__all__ = [
    "bootstrap_exchange_band",
    "flow_price_band",
    "robust_flow_price_fit",
    "study_balancing_costs",
    "study_border_flows",
    "study_consumption_price",
    "study_exchanges_price",
    "study_feature_correlation",
    "study_flows_price",
    "study_price_trends",
    "study_price_volatility",
    "study_zone_correlation",
]
