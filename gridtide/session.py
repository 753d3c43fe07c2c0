"""SparkSession setup for the CLI, and library-specific configuration."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.gridtide.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000
MAX_FILE_BYTES = "spark.gridtide.maxFileBytes"
DEFAULT_MAX_FILE_BYTES = 32 << 20

# Performance tuning only; these settings do not affect results.
_TUNING_CONFIG = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile longer methods, which the wide market table can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Micro-batches and iterative jobs reuse more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 12
_BUFFERED_CELLS_PER_ROW = 16

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session tuned for these jobs. Master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("gridtide")
    spark = builder.config(map={**_TUNING_CONFIG, **(settings or {})}).getOrCreate()
    set_if_unset(spark, local_defaults(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core and less AQE coalescing."""
    if not is_local(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults with `set_if_unset` and unset them when the context exits."""
    applied_keys = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def max_group_rows(spark: SparkSession, buffered_columns: int = 1) -> int:
    """Return the maximum number of rows per key that an operator may send to a single task.

    The limit is lower for operators that buffer many columns and cannot spill, such as a median.
    """
    max_rows = int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))
    return (
        max_rows
        * _BUFFERED_CELLS_PER_ROW
        // max(buffered_columns, _BUFFERED_CELLS_PER_ROW)
    )


def max_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size of an export file that is processed in a single task."""
    return int(spark.conf.get(MAX_FILE_BYTES, str(DEFAULT_MAX_FILE_BYTES)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so straggler tasks overlap with other jobs."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
