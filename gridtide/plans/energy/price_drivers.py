"""Jobs that analyze how load, generation and flow measures relate to each area's price."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.frames import ROWS_PER_DAY, ROWS_PER_WEEK
from gridtide.functions.moments import correlation, pearson
from gridtide.operators.correlation import (
    TOP_COUNT,
    compute_target_moments,
    rank_by_abs_correlation,
)
from gridtide.operators.groups import join_lookup, colocate_by_key
from gridtide.operators.joins import build_join_prefilter, join_on_time
from gridtide.operators.regression import fit_linear_models
from gridtide.operators.rolling import rolling_moments
from gridtide.operators.series import Series
from gridtide.sources.catalog import HOME_ZONE, INTERVAL_KEY, Catalog
from gridtide.sources.scratch import materialize

MAIN_DRIVERS = {
    "actual_consumption": ["grid_load"],
    "actual_generation": ["wind_onshore", "photovoltaics"],
    "physical_flows": ["net_export"],
}


def top_price_drivers(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Rank the ten load, generation and flow measures most correlated with each area's price."""
    catalog = Catalog(spark, data_dir)
    measures = {dataset: catalog.measures(dataset) for dataset in MAIN_DRIVERS}
    joined = _join_price_with_measures(catalog, zone, measures)
    candidates = [
        f"{dataset}/{name}" for dataset, names in measures.items() for name in names
    ]
    joined = colocate_by_key(joined.toDF(*INTERVAL_KEY, zone, *candidates), ["area_id"])
    return (
        compute_target_moments(joined, ["area_id"], zone, candidates)
        .withColumns(
            {
                "dataset": F.substring_index("name", "/", 1),
                "measure": F.substring_index("name", "/", -1),
                "corr": correlation(),
            }
        )
        .dropna(subset="corr")
        .withColumn(
            "top_rank", rank_by_abs_correlation(["area_id"], ["dataset", "measure"])
        )
        .filter(F.col("top_rank") <= TOP_COUNT)
        .select("area_id", "top_rank", "dataset", "measure", "n", "corr")
        .withColumn("abs_corr", F.abs("corr"))
    )


def rolling_load_price_correlation(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Compute the rolling correlation and regression slope of price on residual load per area.

    The trailing window holds a week's worth of hourly rows where both values are non-null.
    Results are null until it holds at least a day's worth.
    """
    catalog = Catalog(spark, data_dir)
    pairs = _join_price_with_measures(
        catalog, zone, {"actual_consumption": ["residual_load"]}
    ).dropna()
    pairs = pairs.toDF(*INTERVAL_KEY, "y", "x")
    series = Series.of(
        pairs, ["area_id"], ["start_ts"], catalog.raw("day_ahead_prices")
    )
    corr = pearson(F.col("cov_x_y"), F.col("cov_x_x"), F.col("cov_y_y"))
    slope = F.try_divide("cov_x_y", "cov_x_x")
    return (
        rolling_moments(series, ["x", "y"], ROWS_PER_WEEK)
        .withColumn("corr", F.when(F.col("n") >= ROWS_PER_DAY, corr))
        .select(
            *INTERVAL_KEY,
            "n",
            "corr",
            F.when(F.col("corr").isNotNull(), slope).alias("slope"),
        )
    )


def price_driver_regression(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Fit a multiple linear regression of price on load, wind, solar and net export per area."""
    joined = _join_price_with_measures(Catalog(spark, data_dir), zone, MAIN_DRIVERS)
    predictors = [name for names in MAIN_DRIVERS.values() for name in names]
    return fit_linear_models(joined, ["area_id"], zone, predictors)


def merit_order_curve(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE, steps: int = 10
) -> DataFrame:
    """Aggregate each area's prices over equal-frequency bins of residual load.

    Expensive plants run only at high load, so binning captures a nonlinearity a linear fit misses.
    """
    pairs = _join_price_with_measures(
        Catalog(spark, data_dir), zone, {"actual_consumption": ["residual_load"]}
    )
    pairs = materialize(pairs.dropna())
    ranked = (
        Series.of(pairs, ["area_id"], ["residual_load", "start_ts"])
        .numbered("rank")
        .rows()
    )
    load_bin = F.floor(F.col("rank") * steps / F.col("count")).cast("int") + 1
    return (
        join_lookup(ranked, pairs.groupBy("area_id").count(), ["area_id"])
        .groupBy("area_id", load_bin.alias("step"))
        .agg(
            F.count("*").alias("n"),
            F.min("residual_load").alias("min_load"),
            F.max("residual_load").alias("max_load"),
            F.avg(zone).alias("mean_price"),
            F.avg((F.col(zone) < 0).cast("double")).alias("negative_share"),
        )
    )


def _join_price_with_measures(
    catalog: Catalog, zone: str, measures: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Inner-join the latest prices and measures on area and start time.

    Deduplication already partitions each table by the join key, so the joins reuse that shuffle.
    """
    prefilter = build_join_prefilter(
        catalog.typed("day_ahead_prices", []), *INTERVAL_KEY
    )
    measure_tables = {
        f"_{dataset}": catalog.values(dataset, names).filter(prefilter)
        for dataset, names in measures.items()
    }
    return join_on_time(
        catalog.values("day_ahead_prices", [zone]), measure_tables, INTERVAL_KEY
    )
