"""Reports that join datasets of different time grains after aggregating to the coarser grain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import row_non_null_count, row_sum
from gridtide.functions.periods import (
    HOUR,
    QUARTER_HOUR,
    hour_start,
    month_start,
    add_seconds,
)
from gridtide.operators.columns import union_all
from gridtide.sources.catalog import (
    HOME_ZONE,
    INTERVAL_KEY,
    Catalog,
    end_time,
    keep_latest_delivery,
)

_BALANCE_TERMS = {
    "load_mwh": ("actual_consumption", "grid_load"),
    "generation_mwh": ("actual_generation", "total"),
    "net_export_mwh": ("physical_flows", "net_export"),
}


def hourly_energy_balance(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Sum load, generation and net export per area and hour, and join the day-ahead price.

    A sum is null unless all four quarter-hours have a value, so that incomplete data is not
    mistaken for a low hourly total.
    """
    catalog = Catalog(spark, data_dir)
    readings = union_all(
        catalog.values(dataset, [measure])
        .toDF(*INTERVAL_KEY, "mwh")
        .withColumn("term", F.lit(term))
        for term, (dataset, measure) in _BALANCE_TERMS.items()
    )

    def sum_if_complete(term: str) -> Column:
        mwh = F.when(F.col("term") == term, F.col("mwh"))
        return F.when(F.count(mwh) == HOUR // QUARTER_HOUR, F.sum(mwh)).alias(term)

    prices = catalog.values("day_ahead_prices", [zone]).toDF(
        "area_id", "hour_ts", "price"
    )
    return (
        readings.groupBy("area_id", hour_start(F.col("start_ts")).alias("hour_ts"))
        .agg(*map(sum_if_complete, _BALANCE_TERMS))
        .withColumn(
            "balance_mwh",
            F.col("generation_mwh") - F.col("load_mwh") - F.col("net_export_mwh"),
        )
        .join(prices, ["area_id", "hour_ts"], "left")
    )


def monthly_costs_and_prices(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Join each area's monthly operator costs to monthly price statistics and balancing volumes."""
    catalog = Catalog(spark, data_dir)
    month = month_start(F.col("start_ts")).alias("month")
    cost_cols = catalog.measures("operator_costs")
    costs = catalog.latest("operator_costs").select(
        *INTERVAL_KEY,
        month,
        F.when(row_non_null_count(cost_cols) > 0, row_sum(cost_cols)).alias(
            "total_cost"
        )
    )
    prices = (
        catalog.values("day_ahead_prices", [zone])
        .groupBy("area_id", month)
        .agg(
            F.count(zone).alias("n_prices"),
            F.avg(zone).alias("mean_price"),
            F.stddev_samp(zone).alias("sd_price"),
        )
    )
    balancing = (
        quarter_hour_balancing(catalog)
        .groupBy("area_id", month)
        .agg(F.sum("volume_up").alias("up_mwh"), F.sum("volume_down").alias("down_mwh"))
    )
    return (
        costs.join(prices, ["area_id", "month"], "left")
        .join(balancing, ["area_id", "month"], "left")
        .fillna(0, "n_prices")
        .drop("month")
    )


def quarter_hour_balancing(catalog: Catalog) -> DataFrame:
    """Return the latest balancing volumes for each quarter-hour.

    The dataset also has monthly rows that share a start time with the month's first quarter-hour.
    These are filtered out before deduplication so they are not treated as corrections.
    """
    df = catalog.timed(
        "balancing_energy", ["volume_up", "volume_down"], end_ts=end_time()
    )
    return keep_latest_delivery(
        df.filter(F.col("end_ts") == add_seconds(F.col("start_ts"), QUARTER_HOUR))
    )
