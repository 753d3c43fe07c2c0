"""Generation reports: resampled output, capacity factors and capture prices."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtide.functions.periods import hour_start, month_start, week_end
from gridtide.operators.resampling import mean_aggregates, resample
from gridtide.sources.catalog import HOME_ZONE, INTERVAL_KEY, SOURCES, Catalog

_HOURS_PER_READING = 0.25


def resample_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each area's generation to hourly, daily and weekly means, keeping empty periods."""
    catalog = Catalog(spark, data_dir)
    aggregates = [
        F.count("*").alias("n_rows"),
        *mean_aggregates(catalog.measures("actual_generation")),
    ]
    resampled = resample(
        catalog.typed("actual_generation"), ["area_id"], "start_ts", aggregates
    )
    return resampled.fillna(0, "n_rows")


def capacity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly capacity factors per area and source from that year's installed capacity.

    Only quarter-hours with a reported value count towards the maximum possible output.
    """
    catalog = Catalog(spark, data_dir)
    readings = catalog.values("actual_generation", SOURCES)
    monthly_energy = _sum_energy_by_source(
        readings.withColumn("month", month_start(F.col("start_ts"))),
        ["area_id", "month"],
        lambda mwh: [F.count(mwh).alias("n")],
    )
    capacity = catalog.values("installed_capacity", SOURCES).unpivot(
        list(INTERVAL_KEY), list(SOURCES), "source", "capacity_mw"
    )
    max_energy_mwh = F.when(
        F.col("capacity_mw") > 0, F.col("capacity_mw") * _HOURS_PER_READING * F.col("n")
    )
    return (
        monthly_energy.withColumn(
            "start_ts", F.trunc("month", "year").cast("timestamp_ntz")
        )
        .join(capacity, [*INTERVAL_KEY, "source"], "left")
        .select(*monthly_energy.columns, "capacity_mw")
        .withColumn("capacity_factor", F.try_divide("energy_mwh", max_energy_mwh))
    )


def generation_mix_value(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Compute each source's generation share and capture price per market and week.

    ``capture_price`` is the mean hourly price weighted by the source's generation.
    """
    catalog = Catalog(spark, data_dir)
    prices = catalog.values("day_ahead_prices", [zone]).toDF(
        "area_id", "hour_ts", "price"
    )
    generation_with_prices = (
        catalog.latest("actual_generation", SOURCES)
        .withColumn("hour_ts", hour_start(F.col("start_ts")))
        .join(prices, ["area_id", "hour_ts"], "left")
        .select(
            "market_id",
            week_end(F.col("start_ts")).alias("week_end"),
            "price",
            *SOURCES,
        )
    )
    price = F.col("price")

    def revenue_aggregates(mwh: Column) -> list[Column]:
        priced_mwh = F.coalesce(F.sum(F.when(price.isNotNull(), mwh)), F.lit(0.0))
        return [priced_mwh.alias("priced_mwh"), F.sum(mwh * price).alias("revenue")]

    keys = ["market_id", "week_end"]
    weekly_total = F.sum("energy_mwh").over(Window.partitionBy(*keys))
    return _sum_energy_by_source(
        generation_with_prices, keys, revenue_aggregates
    ).select(
        *keys,
        "source",
        "energy_mwh",
        F.try_divide("energy_mwh", weekly_total).alias("share"),
        "priced_mwh",
        F.try_divide("revenue", "priced_mwh").alias("capture_price"),
    )


def _sum_energy_by_source(
    df: DataFrame, keys: list[str], extra_aggregates: Callable[[Column], list[Column]]
) -> DataFrame:
    """Compute ``energy_mwh`` and ``extra_aggregates`` per key and source, dropping null totals.

    Sources are unpivoted after aggregation, which shuffles a twelfth as many rows.
    """
    summaries = [
        F.struct(
            *extra_aggregates(F.col(source)), F.sum(source).alias("energy_mwh")
        ).alias(source)
        for source in SOURCES
    ]
    return (
        df.groupBy(*keys)
        .agg(*summaries)
        .unpivot(keys, list(SOURCES), "source", "summary")
        .select(*keys, "source", "summary.*")
        .dropna(subset="energy_mwh")
    )
