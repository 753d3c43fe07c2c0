"""Jobs that parse, audit and prepare the interval datasets."""

from gridtide.plans.datasets.preparation import (
    impute_price_medians,
    load_dataset_catalog,
    scale_installed_capacity,
    sort_prices_by_time,
)
from gridtide.plans.datasets.quality import (
    delivery_delays,
    measure_quality_audit,
    series_gaps,
    strict_time_check,
)

__all__ = [
    "delivery_delays",
    "impute_price_medians",
    "load_dataset_catalog",
    "measure_quality_audit",
    "scale_installed_capacity",
    "series_gaps",
    "sort_prices_by_time",
    "strict_time_check",
]
