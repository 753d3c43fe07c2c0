"""Rolling statistics over the trailing rows of an ordered window.

Frames are row-based and end at the current row, so missing hours widen the time span they cover
and a null value still counts as a row.

Spark recomputes a sliding aggregate for every row. Long frames are therefore built from lagged
aggregates of shorter subframes: a week as seven days takes 31 operations instead of 168. Values
are never subtracted, so floating-point error does not accumulate along a series.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import total

ROWS_PER_DAY = 24
ROWS_PER_WEEK = 168


def trailing_window(window: WindowSpec, n_rows: int) -> WindowSpec:
    """Return a window covering the current row and up to ``n_rows - 1`` preceding rows."""
    return window.rowsBetween(1 - n_rows, Window.currentRow)


def subframe_offsets(n_rows: int) -> range:
    """Return the lag at which each subframe ends. The range's step is the subframe length."""
    return range(0, n_rows, ROWS_PER_DAY if n_rows % ROWS_PER_DAY == 0 else n_rows)


def rolling_mean(value: Column, window: WindowSpec, n_rows: int) -> Column:
    """Return the mean of the non-null values in the frame, or null if there are none."""
    offsets = subframe_offsets(n_rows)
    subframe = trailing_window(window, offsets.step)
    if len(offsets) == 1:
        return F.avg(value).over(subframe)
    sums = F.coalesce(F.sum(value).over(subframe), F.lit(0.0))
    counts = F.count(value).over(subframe)
    return F.try_divide(
        total(F.lag(sums, offset, 0.0).over(window) for offset in offsets),
        total(F.lag(counts, offset, 0).over(window) for offset in offsets),
    )


def full_rolling_mean(value: Column, window: WindowSpec, n_rows: int) -> Column:
    """Return `rolling_mean`, or null if the frame has fewer than ``n_rows`` non-null values."""
    is_full = F.count(value).over(trailing_window(window, n_rows)) == n_rows
    return F.when(is_full, rolling_mean(value, window, n_rows))


def rolling_stddev(value: Column, window: WindowSpec, n_rows: int) -> Column:
    """Return the frame's sample standard deviation; null with fewer than two non-null values."""
    return F.stddev_samp(value).over(trailing_window(window, n_rows))


def forward_fill(value: Column, window: WindowSpec) -> Column:
    """Fill nulls with the most recent non-null value."""
    expanding_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(expanding_window)


def price_history_features(price: Column, window: WindowSpec) -> dict[str, Column]:
    """Build the standard rolling and lag features of an hourly price over `ROWS_PER_WEEK` rows."""
    return {
        "mean_24": rolling_mean(price, window, ROWS_PER_DAY),
        "mean_168": rolling_mean(price, window, ROWS_PER_WEEK),
        "volatility_24": rolling_stddev(price, window, ROWS_PER_DAY),
        "lag_1": F.lag(price, 1).over(window),
        "lag_24": F.lag(price, ROWS_PER_DAY).over(window),
    }
