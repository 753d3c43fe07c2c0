"""A resumable job that runs the refine, transform and finalize stages.

Each step writes its table first, then a checkpoint under ``progress/``. Only the checkpoint marks
the step as complete, so partial output is recomputed rather than read.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.operators.columns import require_non_empty, require_columns
from gridtide.operators.imputation import fill_and_scale
from gridtide.plans.datasets.preparation import load_refined_dataset
from gridtide.plans.market.finalize import (
    FINALIZED_TABLE,
    joined_starts,
    store_finalized,
)
from gridtide.plans.market.joining import MARKET_DATASETS, joinable, market_sides
from gridtide.session import run_concurrently
from gridtide.sources.catalog import INTERVAL_KEY, Catalog, get_measure_columns
from gridtide.sources.outputs import OutputFolder, RowCount, from_records

log = logging.getLogger(__name__)

STAGES = ("refine", "transform", "finalize")

_DAILY_SCHEMA = (
    "area_id LONG, period TIMESTAMP_NTZ, germany DOUBLE, avg_price DOUBLE, forecast_total DOUBLE, "
    "generation_imbalance DOUBLE, consumption_imbalance DOUBLE, mean_24 DOUBLE, mean_168 DOUBLE, "
    "volatility_24 DOUBLE, change_24 DOUBLE"
)


class UnfinishedStageError(RuntimeError):
    """Raised when a stage runs before its upstream stage has completed."""


def run_market_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage: str | None = None,
) -> DataFrame:
    """Process the seven raw market datasets into finalized tables of scaled values.

    Runs refine, transform and finalize, or only the given ``stage``, skipping steps already
    completed in ``output_dir``. Returns the daily table, which is empty until the finalize
    stage has run.
    """
    if stage not in (None, *STAGES):
        raise ValueError(f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    layers = MarketLayers(Catalog(spark, data_dir), OutputFolder(spark, output_dir))
    if stage in (None, "refine"):
        run_concurrently(spark, layers.refine, MARKET_DATASETS)
    if stage in (None, "transform"):
        run_concurrently(spark, layers.transform, MARKET_DATASETS)
    if stage in (None, "finalize"):
        layers.finalize()
    return layers.daily_table()


class MarketLayers:
    """Builds the stored layers of a pipeline run. Each step reads the previous layer."""

    def __init__(self, catalog: Catalog, out: OutputFolder):
        self.catalog = catalog
        self.out = out

    def refine(self, dataset: str) -> None:
        """Parse a dataset into typed columns and drop rows without any timestamp."""
        table = f"refined/{dataset}"
        if not self._progress(table):
            read_counter = RowCount()
            n_written = self._store(
                table, load_refined_dataset(self.catalog, dataset, read=read_counter)
            )
            self._finish(table, _row_count_metrics(read_counter.total(), n_written))

    def transform(self, dataset: str) -> None:
        """Impute missing values and scale a refined dataset's measures per area."""
        table = f"transformed/{dataset}"
        if not self._progress(table):
            refined = self._finished(f"refined/{dataset}")
            measures = require_non_empty(
                get_measure_columns(refined), f"{dataset} measure"
            )
            n_written = self._store(
                table, fill_and_scale(refined, ["area_id"], measures)
            )
            self._finish(
                table, _row_count_metrics(self._size(f"refined/{dataset}"), n_written)
            )

    def finalize(self) -> None:
        """Join the transformed datasets and write the hourly, daily and weekly tables."""
        if self._progress(FINALIZED_TABLE):
            return
        tables = {
            name: self._finished(f"transformed/{name}") for name in MARKET_DATASETS
        }
        join_inputs = market_sides(joinable(tables))
        matched = joined_starts(join_inputs)
        stored = store_finalized(self.out, join_inputs, starts=matched)
        rows_matched = (
            matched.agg(*[F.sum(name).alias(name) for name in tables]).fillna(0).first()
        )
        rows_read = {name: self._size(f"transformed/{name}") for name in tables}
        metrics = {
            "rows_read": rows_read,
            "rows_dropped": {
                name: rows_read[name] - rows_matched[name] for name in tables
            },
            "rows_written": stored.count(),
        }
        self._finish(FINALIZED_TABLE, metrics)

    def daily_table(self) -> DataFrame:
        """Return the summary columns of the finalized table at daily grain."""
        spark = self.out.spark
        if not self._progress(FINALIZED_TABLE):
            return from_records(spark, [], _DAILY_SCHEMA)
        reader = spark.read.schema(f"{_DAILY_SCHEMA}, grain STRING")
        periods = reader.parquet(self.out.path(FINALIZED_TABLE))
        return periods.filter(F.col("grain") == "day").drop("grain")

    def _store(self, table: str, df: DataFrame) -> int:
        """Write a layer's table and return its row count."""
        write_counter = RowCount()
        self.out.store(table, write_counter.attached_to(df))
        return write_counter.total()

    def _progress(self, table: str) -> dict | None:
        return self.out.read_note(f"progress/{table}")

    def _finish(self, table: str, metrics: dict) -> None:
        self.out.write_note(f"progress/{table}", metrics)
        log.info("Finished %s: %s", table, metrics)

    def _size(self, table: str) -> int:
        return self._progress(table)["rows_written"]

    def _finished(self, table: str) -> DataFrame:
        if not self._progress(table):
            raise UnfinishedStageError(f"{self.out.path(table)} has not been completed")
        df = self.out.load(table)
        require_columns(df, ["row_id", *INTERVAL_KEY], table)
        return df


def _row_count_metrics(rows_read: int, rows_written: int) -> dict:
    return {
        "rows_read": rows_read,
        "rows_dropped": rows_read - rows_written,
        "rows_written": rows_written,
    }
