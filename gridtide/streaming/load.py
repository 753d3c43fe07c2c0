"""Streaming jobs for actual and forecast grid load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.cells import matches_safe_time_pattern
from gridtide.functions.periods import hour_start
from gridtide.session import run_concurrently
from gridtide.sources.catalog import INTERVAL_KEY, has_start, type_cells
from gridtide.sources.keyed_table import KeyedTable
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.quarantine import quarantine_table, start_text
from gridtide.streaming.runner import (
    DEFAULT_BATCHES,
    upsert_available_batches,
    stream_dataset,
)

_HOUR_SCHEMA = (
    "area_id LONG, hour_ts TIMESTAMP_NTZ, n_rows LONG, n_values LONG, "
    "mean_load DOUBLE, peak_load DOUBLE, mean_residual DOUBLE"
)
_PAIR_SCHEMA = (
    "actual_row_id LONG, forecast_row_id LONG, area_id LONG, start_ts TIMESTAMP_NTZ, "
    "actual_load DOUBLE, forecast_load DOUBLE, imbalance DOUBLE"
)


def stream_hourly_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert each area's hourly mean and peak load into the ``hours`` table.

    Late readings always update their hour. Rows without a valid start time go to ``quarantine``.
    """
    out = OutputFolder(spark, output_dir)
    hourly_load = KeyedTable(
        out, "hours", _HOUR_SCHEMA, ["area_id", "hour_ts"], "hour_ts"
    )
    quarantine = quarantine_table(out)
    raw_df = stream_dataset(out, data_dir, "actual_consumption", batches)
    hourly_df = (
        type_cells(raw_df, ["grid_load", "residual_load"])
        .filter(has_start())
        .groupBy("area_id", hour_start(F.col("start_ts")).alias("hour_ts"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count("grid_load").alias("n_values"),
            F.avg("grid_load").alias("mean_load"),
            F.max("grid_load").alias("peak_load"),
            F.avg("residual_load").alias("mean_residual"),
        )
    )
    # The hourly query already parses every start time, so only reparse those that may be invalid.
    suspect_df = raw_df.filter(~matches_safe_time_pattern(start_text()))
    invalid_df = type_cells(suspect_df, [], start_text=start_text()).filter(
        ~has_start()
    )
    query_args = [
        (hourly_df, hourly_load, "update"),
        (invalid_df, quarantine, "append"),
    ]
    run_concurrently(spark, lambda args: upsert_available_batches(*args), query_args)
    return hourly_load.read()


def stream_consumption_imbalance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join the actual and forecast load streams and append their imbalance to ``pairs``.

    Either side may arrive arbitrarily late. Duplicates and corrections produce additional pairs.
    """
    out = OutputFolder(spark, output_dir)
    pairs = KeyedTable(out, "pairs", _PAIR_SCHEMA, ["actual_row_id", "forecast_row_id"])

    def read_load_stream(load_type: str) -> DataFrame:
        raw_df = stream_dataset(out, data_dir, f"{load_type}_consumption", batches)
        load_df = type_cells(raw_df, ["grid_load"]).filter(has_start())
        return load_df.select(
            *INTERVAL_KEY,
            F.col("row_id").alias(f"{load_type}_row_id"),
            F.col("grid_load").alias(f"{load_type}_load"),
        )

    actual_df, forecast_df = run_concurrently(
        spark, read_load_stream, ["actual", "forecast"]
    )
    joined_df = actual_df.join(forecast_df, list(INTERVAL_KEY)).withColumn(
        "imbalance", F.col("actual_load") - F.col("forecast_load")
    )
    upsert_available_batches(joined_df, pairs)
    return pairs.read_appended()
