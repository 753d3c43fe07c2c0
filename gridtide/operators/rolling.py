"""Rolling means, variances and covariances over large window frames."""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import total
from gridtide.functions.frames import subframe_offsets, trailing_window
from gridtide.operators.cleaning import evaluate_once
from gridtide.operators.series import Series


def rolling_moments(
    series: Series, cols: Sequence[str], n_rows: int, skip: int = 0
) -> DataFrame:
    """Add ``n``, ``mean_<a>`` and the population covariances ``cov_<a>_<b>`` of a trailing frame.

    The frame has up to ``n_rows`` rows and ends ``skip`` rows before the current row. ``cols``
    must not contain nulls. A column that is constant in the frame has covariances of exactly zero.

    The frame is split into short subframes (see `gridtide.functions.frames`). Its covariance is
    the pooled within-subframe covariance plus the covariance of the subframe means.
    """
    offsets = subframe_offsets(n_rows)
    subframes = [f"_piece_{lag}" for lag in offsets]
    cov_pairs = {
        f"cov_{a}_{b}": (a, b) for a, b in combinations_with_replacement(cols, 2)
    }

    def summarise_subframe(window: WindowSpec) -> dict[str, Column]:
        frame = trailing_window(window, offsets.step)
        fields = {"n": F.count("*").over(frame)}
        for name in cols:
            # Clamp to [min, max] so the mean of identical values is exact for any row count.
            low = F.min(name).over(frame)
            high = F.max(name).over(frame)
            fields[name] = F.least(F.greatest(F.avg(name).over(frame), low), high)
        fields |= {
            name: F.covar_pop(a, b).over(frame) for name, (a, b) in cov_pairs.items()
        }
        return {
            "_summary": F.struct(*[value.alias(name) for name, value in fields.items()])
        }

    def lag_summaries(window: WindowSpec) -> dict[str, Column]:
        return {
            s: F.lag("_summary", skip + lag).over(window)
            for s, lag in zip(subframes, offsets)
        }

    def weighted_mean(value_fn: Callable[[Column], Column]) -> Column:
        weighted = (F.col(s)["n"] * value_fn(F.col(s)) for s in subframes)
        return F.try_divide(
            total(F.coalesce(term, F.lit(0.0)) for term in weighted), "n"
        )

    # Centre the means on the latest subframe's mean to keep the products small.
    def centre(stats: Column, name: str) -> Column:
        return stats[name] - F.col(subframes[0])[name]

    def mean_offset(name: str) -> Column:
        return weighted_mean(lambda stats: centre(stats, name))

    def covariance(name: str, a: str, b: str) -> Column:
        moment = weighted_mean(
            lambda stats: stats[name] + centre(stats, a) * centre(stats, b)
        )
        return moment - F.col(f"_drift_{a}") * F.col(f"_drift_{b}")

    mean_offsets = {f"_drift_{name}": mean_offset(name) for name in cols}
    means = {
        f"mean_{name}": F.col(subframes[0])[name] + F.col(f"_drift_{name}")
        for name in cols
    }
    covariances = {name: covariance(name, a, b) for name, (a, b) in cov_pairs.items()}
    return (
        series.framed(n_rows + skip, summarise_subframe, lag_summaries)
        .rows()
        .withColumn("n", total(F.coalesce(F.col(s)["n"], F.lit(0)) for s in subframes))
        .withColumns(mean_offsets)
        .select("*", evaluate_once(means | covariances))
        .drop("_summary", *subframes, *mean_offsets)
    )
