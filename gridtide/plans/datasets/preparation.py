"""Type casting, sorting, imputation and scaling for individual datasets."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import row_non_null_count
from gridtide.operators.cleaning import drop_empty_rows
from gridtide.operators.columns import require_columns, union_all
from gridtide.operators.imputation import fill_and_scale, fill_with_medians
from gridtide.operators.series import Series
from gridtide.session import run_concurrently
from gridtide.sources.catalog import (
    DATASETS,
    Catalog,
    Measures,
    end_time,
    get_measure_columns,
)
from gridtide.sources.outputs import OutputFolder, RowCount, from_records
from gridtide.sources.scratch import materialize

log = logging.getLogger(__name__)


def load_refined_dataset(
    catalog: Catalog, name: str, measures: Measures = None, read: RowCount | None = None
) -> DataFrame:
    """Load a typed dataset, dropping rows whose start and end timestamps are both null.

    If provided, ``read`` records the row count before filtering.
    """
    require_columns(catalog.raw(name), ["start_date", "end_date"], name)
    typed_df = catalog.typed(name, measures, end_ts=end_time())
    return drop_empty_rows(
        read.attached_to(typed_df) if read else typed_df, ["start_ts", "end_ts"]
    )


def load_dataset_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    datasets: Sequence[str] = tuple(DATASETS),
) -> DataFrame:
    """Write each dataset to a typed table of the same name and return summary statistics.

    The raw text is parsed only once. The summary is computed from the typed tables and is also
    written as ``catalog``.
    """
    catalog = Catalog(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    raw_counts = run_concurrently(
        spark,
        lambda name: {"dataset": name, "n_rows": catalog.raw(name).count()},
        datasets,
    )

    def write_dataset(name: str) -> DataFrame:
        table = output.store(name, load_refined_dataset(catalog, name))
        n_numbers = row_non_null_count(get_measure_columns(table)).alias("n_numbers")
        return table.select(
            F.lit(name).alias("dataset"), "area_id", "start_ts", "end_ts", n_numbers
        )

    table_stats = (
        union_all(run_concurrently(spark, write_dataset, datasets))
        .groupBy("dataset")
        .agg(
            F.count("*").alias("kept_rows"),
            F.count("start_ts").alias("n_starts"),
            F.count("end_ts").alias("n_ends"),
            F.count_distinct("area_id").alias("n_areas"),
            F.sum("n_numbers").alias("n_numbers"),
            F.min("start_ts").alias("first_start"),
            F.max("start_ts").alias("last_start"),
        )
    )
    summary = (
        from_records(spark, raw_counts, "dataset STRING, n_rows LONG")
        .join(table_stats, "dataset", "left")
        .fillna(0)
        .select(
            "dataset",
            "n_rows",
            (F.col("n_rows") - F.col("n_starts")).alias("missing_start"),
            (F.col("n_rows") - F.col("n_ends")).alias("missing_end"),
            "kept_rows",
            "n_areas",
            "n_numbers",
            "first_start",
            "last_start",
            (F.col("kept_rows") == 0).alias("is_empty"),
        )
    )
    summary = output.store("catalog", summary)
    for row in summary.filter("is_empty").select("dataset").collect():
        log.warning("No row of %s has a readable time; its table is empty", row.dataset)
    return summary


def sort_prices_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a zero-based row number to each market's prices, ordered by start time, nulls last."""
    catalog = Catalog(spark, data_dir)
    prices = load_refined_dataset(catalog, "day_ahead_prices", []).drop("received_at")
    order = [F.asc_nulls_last("start_ts"), "area_id", "row_id"]
    series = Series.of(
        prices, ["market_id"], order, sized_by=catalog.raw("day_ahead_prices")
    )
    return series.numbered("position").rows().select(*prices.columns, "position")


def impute_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with the exact median for the same market and zone."""
    catalog = Catalog(spark, data_dir)
    zones = catalog.measures("day_ahead_prices")
    prices = materialize(
        catalog.typed("day_ahead_prices").select("row_id", "market_id", *zones)
    )
    return (
        fill_with_medians(
            prices.withColumn("n_given", row_non_null_count(zones)),
            ["market_id"],
            zones,
        )
        .withColumn("n_filled", row_non_null_count(zones) - F.col("n_given"))
        .drop("n_given")
    )


def scale_installed_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale yearly capacity to [0, 1] per area and source, after median imputation."""
    catalog = Catalog(spark, data_dir)
    capacity = catalog.typed("installed_capacity").unpivot(
        ["row_id", "area_id", "start_ts"],
        catalog.measures("installed_capacity"),
        "source",
        "mw",
    )
    scaled = fill_and_scale(
        materialize(capacity), ["area_id", "source"], ["mw"], ["scaled"]
    )
    return scaled.select("row_id", "source", "area_id", "start_ts", "mw", "scaled")
