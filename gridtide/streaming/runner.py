"""Helpers for reading datasets as streams and processing all available micro-batches."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from gridtide.session import local_defaults, set_if_unset
from gridtide.sources import filesystem, scratch
from gridtide.sources.catalog import DATASETS, table_path
from gridtide.sources.keyed_table import KeyedTable
from gridtide.sources.outputs import OutputFolder

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES = "spark.gridtide.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 64 << 30

# Without a watermark, state grows unbounded, so store it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_AQE_ENABLED = "spark.sql.adaptive.enabled"
# Start queries one at a time, since each temporarily changes the shared session config.
_query_start_lock = threading.Lock()


def stream_dataset(
    out: OutputFolder, data_dir: str, name: str, batches: int
) -> DataFrame:
    """Stream the raw rows of one of the `DATASETS`. See `stream_table`."""
    return stream_table(out, data_dir, name, DATASETS[name].schema, batches)


def stream_table(
    out: OutputFolder, data_dir: str, name: str, schema: str, batches: int
) -> DataFrame:
    """Stream a Parquet table, splitting its backlog into roughly ``batches`` micro-batches.

    If the table is a folder, it is monitored for new files. A single-file table is split into
    several files on the first run, because a micro-batch cannot read part of a file.
    """
    spark = out.spark
    landing_path = table_path(data_dir, name)
    if not filesystem.is_folder(spark, landing_path):
        source_df = spark.read.schema(schema).parquet(landing_path)
        landing_path = out.path("landing", name)
        if not filesystem.is_complete(spark, landing_path):
            rows_per_file = math.ceil(source_df.count() / batches)
            writer = source_df.write.options(**filesystem.STATIC_OVERWRITE_OPTIONS)
            writer.option("maxRecordsPerFile", rows_per_file).parquet(
                landing_path, mode="overwrite"
            )
    return (
        rate_limited_reader(spark, landing_path, batches)
        .schema(schema)
        .parquet(landing_path)
    )


def rate_limited_reader(
    spark: SparkSession, folder: str, batches: int
) -> DataStreamReader:
    """Return a reader that consumes the backlog in ``folder`` in roughly ``batches`` micro-batches.

    More batches are used if needed to stay within `MAX_BATCH_BYTES`. A single file may exceed it.
    """
    backlog_bytes = filesystem.total_size(spark, folder)
    max_bytes = int(spark.conf.get(MAX_BATCH_BYTES, str(DEFAULT_MAX_BATCH_BYTES)))
    if backlog_bytes > max_bytes:
        return spark.readStream.option(
            "maxBytesPerTrigger", min(max_bytes, backlog_bytes // batches + 1)
        )
    files_per_batch = max(1, round(filesystem.count_entries(spark, folder) / batches))
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def upsert_available_batches(
    stream: DataFrame, table: KeyedTable, output_mode: str = "append"
) -> None:
    """Upsert each micro-batch directly into ``table``. See `process_available_batches`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _inherit_adaptive_execution(table.spark, batch_df.sparkSession):
            table.upsert(batch_id, batch_df)

    process_available_batches(stream, table, upsert_batch, output_mode)


def process_available_batches(
    stream: DataFrame,
    table: KeyedTable,
    handle_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``handle_batch`` on every micro-batch not yet processed for ``table``, then stop.

    The checkpoint is stored in the table's folder so that both are moved or deleted together.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.short_lived(table.spark):
            handle_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", filesystem.join_path(table.path, "_checkpoint"))
        .trigger(availableNow=True)
    )
    with _query_start_lock, _apply_state_defaults(table.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _inherit_adaptive_execution(
    spark: SparkSession, stream_session: SparkSession
) -> Iterator[None]:
    """Apply the AQE setting of ``spark`` to a stream while an already planned batch is written.

    Spark disables AQE for stateful streams and then ignores the hint to rebalance by month, so
    every state partition would write a small file for every month.
    """
    original_value = stream_session.conf.get(_AQE_ENABLED)
    stream_session.conf.set(_AQE_ENABLED, spark.conf.get(_AQE_ENABLED))
    try:
        yield
    finally:
        stream_session.conf.set(_AQE_ENABLED, original_value)


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set missing state store defaults while a query copies the session config."""
    applied_keys = set_if_unset(spark, _STATE_SETTINGS | local_defaults(spark))
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
