"""Accuracy of day-ahead forecasts and schedules against actuals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.moments import correlation, paired_moments, slope
from gridtide.functions.periods import HOUR, hour_start, month_start, to_seconds
from gridtide.operators.joins import join_on_time
from gridtide.plans.energy.balance import quarter_hour_balancing
from gridtide.sources.catalog import (
    BORDERS,
    DIRECTIONS,
    INTERVAL_KEY,
    WEATHER_SOURCES,
    Catalog,
    end_time,
)


def load_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the quarter-hourly load forecast per market and hour of day."""
    catalog = Catalog(spark, data_dir)
    actual = catalog.latest("actual_consumption", ["grid_load"]).dropna(
        subset="grid_load"
    )
    forecast = catalog.values("forecast_consumption", ["grid_load"]).dropna()
    error = F.col("grid_load") - F.col("forecast")
    relative_error = F.try_divide(F.sum(F.abs(error)), F.sum(F.abs("grid_load")))
    return (
        actual.join(
            forecast.withColumnRenamed("grid_load", "forecast"), list(INTERVAL_KEY)
        )
        .groupBy("market_id", F.hour("start_ts").alias("hour_of_day"))
        .agg(
            F.count("*").alias("n"),
            *_error_metrics(error),
            relative_error.alias("relative_error"),
        )
    )


def renewable_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for wind and solar forecasts per area and month.

    Forecasts are hourly in some areas and quarter-hourly in others, so both forecasts and
    actuals are first aggregated to hourly totals.
    """
    catalog = Catalog(spark, data_dir)
    actual = F.col("actual")
    forecast = F.col("forecast")
    return (
        _hourly_energies(catalog, "actual_generation", "actual")
        .join(
            _hourly_energies(catalog, "forecast_generation", "forecast"),
            ["area_id", "hour_ts"],
        )
        .withColumn("source", F.lit(list(WEATHER_SOURCES)))
        .select(
            "area_id", "hour_ts", F.inline(F.arrays_zip("source", "actual", "forecast"))
        )
        .dropna()
        .groupBy("area_id", month_start(F.col("hour_ts")).alias("month"), "source")
        .agg(
            F.count("*").alias("n_hours"),
            F.sum(actual).alias("actual_mwh"),
            F.sum(forecast).alias("forecast_mwh"),
            *_error_metrics(actual - forecast),
        )
    )


def unscheduled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare physical net flows with scheduled exchanges per area, day and border."""
    catalog = Catalog(spark, data_dir)
    deviation = F.abs(F.col("physical") - F.col("scheduled"))
    return (
        _net_flows(catalog, "physical_flows", "physical")
        .join(
            _net_flows(catalog, "scheduled_exchanges", "scheduled"), list(INTERVAL_KEY)
        )
        .withColumn("border", F.lit(list(BORDERS)))
        .select(
            *INTERVAL_KEY, F.inline(F.arrays_zip("border", "physical", "scheduled"))
        )
        .dropna()
        .groupBy("area_id", F.col("start_ts").cast("date").alias("day"), "border")
        .agg(
            F.count("*").alias("n"),
            F.sum("physical").alias("physical_mwh"),
            F.sum("scheduled").alias("scheduled_mwh"),
            F.avg(deviation).alias("mean_abs_deviation"),
            F.max(deviation).alias("max_abs_deviation"),
        )
    )


def balancing_against_load_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress net balancing energy on load forecast error per area and month.

    ``slope`` is the net upward energy activated per MWh of load above the forecast.
    """
    catalog = Catalog(spark, data_dir)
    volumes = quarter_hour_balancing(catalog).select(
        *INTERVAL_KEY, "volume_up", "volume_down"
    )
    right_dfs = {
        "_forecast": catalog.values("forecast_consumption", ["grid_load"]),
        "_balancing": volumes,
    }
    error = F.col("grid_load") - F.col("grid_load_forecast")
    return (
        join_on_time(
            catalog.values("actual_consumption", ["grid_load"]), right_dfs, INTERVAL_KEY
        )
        .groupBy("area_id", month_start(F.col("start_ts")).alias("month"))
        .agg(*paired_moments(error, F.col("volume_up") - F.col("volume_down")))
        .select(
            "area_id",
            "month",
            "n",
            F.col("mean_x").alias("mean_error"),
            F.col("mean_y").alias("mean_net_up"),
            correlation().alias("corr"),
            slope().alias("slope"),
        )
    )


def _error_metrics(error: Column) -> list[Column]:
    return [
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    ]


def _hourly_energies(catalog: Catalog, dataset: str, output_col: str) -> DataFrame:
    """Return an array of `WEATHER_SOURCES` totals per area and hour; incomplete totals are null."""
    duration = F.col("seconds")
    hourly_totals = [
        F.when(
            F.sum(F.when(F.col(source).isNotNull(), duration)) == HOUR, F.sum(source)
        )
        for source in WEATHER_SOURCES
    ]
    return (
        catalog.latest(dataset, WEATHER_SOURCES, end_ts=end_time())
        .withColumn(
            "seconds", to_seconds(F.col("end_ts")) - to_seconds(F.col("start_ts"))
        )
        .filter(duration > 0)
        .groupBy("area_id", hour_start(F.col("start_ts")).alias("hour_ts"))
        .agg(F.array(*hourly_totals).alias(output_col))
    )


def _net_flows(catalog: Catalog, dataset: str, output_col: str) -> DataFrame:
    """Return an array of net flows, in `BORDERS` order, per area and start time."""
    cols = [f"{border}_{direction}" for border in BORDERS for direction in DIRECTIONS]
    flows = [
        F.col(f"{border}_export") + F.col(f"{border}_import") for border in BORDERS
    ]
    return catalog.values(dataset, cols).select(
        *INTERVAL_KEY, F.array(*flows).alias(output_col)
    )
