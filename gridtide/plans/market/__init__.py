"""Jobs that combine the seven main datasets into feature tables."""

from gridtide.plans.market.stages import run_market_stages

__all__ = [
    "run_market_stages",
]
