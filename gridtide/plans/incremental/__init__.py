"""Jobs that incrementally merge new deliveries into stored tables."""

from gridtide.plans.incremental.daily_load import refresh_daily_load
from gridtide.plans.incremental.exports import merge_overlapping_exports
from gridtide.plans.incremental.prices import upsert_price_corrections

__all__ = [
    "merge_overlapping_exports",
    "refresh_daily_load",
    "upsert_price_corrections",
]
