"""Job registry. Listing a job in its package's ``__all__`` exposes it on the command line."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridtide import streaming
from gridtide.plans import (
    datasets,
    energy,
    exports,
    incremental,
    market,
    movement,
    prices,
    studies,
)

Job = Callable[..., DataFrame]

_PACKAGES = (
    exports,
    datasets,
    market,
    studies,
    prices,
    energy,
    movement,
    incremental,
    streaming,
)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    return {
        name: getattr(package, name)
        for package in _PACKAGES
        for name in package.__all__
    }
