"""Seasonal profiles and rolling volatility of day-ahead prices."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.frames import ROWS_PER_DAY, rolling_stddev, trailing_window
from gridtide.operators.columns import union_all
from gridtide.operators.resampling import compute_seasonal_profile
from gridtide.plans.datasets.quality import quarantine_times
from gridtide.plans.prices.history import load_price_series
from gridtide.sources.catalog import HOME_ZONE, Catalog
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.scratch import materialize


def study_price_trends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zone: str = HOME_ZONE,
    strict: bool = False,
) -> DataFrame:
    """Compute each market's mean price by hour of day and by week of year.

    Writes ``hour_profile`` and ``week_profile``. Rows with an unparseable start time are
    quarantined in ``unreadable_times``, and fail the job if ``strict`` is set.
    """
    catalog = Catalog(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    quarantine_times(catalog, output, ["day_ahead_prices"], strict)
    means = compute_seasonal_profile(
        catalog.typed("day_ahead_prices", [zone]), ["market_id"], "start_ts", zone
    )
    means = materialize(means.withColumnRenamed("mean", "mean_price"))
    profiles = {
        f"{kind}_profile": means.filter(F.col("kind") == kind).orderBy(
            "market_id", "bucket"
        )
        for kind in ("hour", "week")
    }
    return union_all(output.store_all(profiles).values())


def study_price_volatility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zone: str = HOME_ZONE,
    frame_rows: int = ROWS_PER_DAY,
) -> DataFrame:
    """Compute the rolling standard deviation of each area's price and write ``volatility``."""

    def volatility_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "n": F.count("price").over(trailing_window(window, frame_rows)),
            "volatility": rolling_stddev(F.col("price"), window, frame_rows),
        }

    prices = load_price_series(Catalog(spark, data_dir), [zone], price=F.col(zone))
    volatility_df = prices.framed(frame_rows, volatility_columns).rows()
    return OutputFolder(spark, output_dir).store("volatility", volatility_df)
