"""Partitioning and join helpers for per-key operations on skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.names import quoted
from gridtide.session import max_group_rows
from gridtide.sources.scratch import materialize

_TASKS_PER_KEY = 16
_MAX_TASKS_PER_CORE = 16
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 10_000, 250_000


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that keeps the rows sorted per task bounded as the table grows."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // _MIN_TASK_ROWS)
    return max(1, parallelism, math.ceil(n_rows / _MAX_TASK_ROWS))


def range_partition_and_sort(
    rows: DataFrame, n_partitions: int, *order: Column | str
) -> DataFrame:
    """Sort into ``n_partitions`` range partitions. If that is 1, use the session's settings."""
    if n_partitions == 1:
        return rows.orderBy(*order)
    return rows.repartitionByRange(n_partitions, *order).sortWithinPartitions(*order)


def split_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    held_columns: int = 1,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split rows into small groups, which fit in one task, and large groups.

    Either result is None if it has no groups. If given, ``sized_by`` is used to count group
    sizes; it should be cheaper to scan than ``rows`` and must have at least as many rows for
    every key. See `max_group_rows` for ``held_columns``.
    """
    return split_by_group_size_with_count(rows, keys, sized_by, held_columns)[:2]


def split_by_group_size_with_count(
    rows: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    held_columns: int = 1,
) -> tuple[DataFrame | None, DataFrame | None, int]:
    """Like `split_by_group_size`, but also return an upper bound on the large groups' row count."""
    is_large = F.col("count") > max_group_rows(rows.sparkSession, held_columns)
    group_sizes = (rows if sized_by is None else sized_by).groupBy(*keys).count()
    large_row_total = F.sum(F.when(is_large, F.col("count")))
    n_large_rows, n_small_groups = group_sizes.agg(
        large_row_total, F.count_if(~is_large)
    ).first()
    if not n_large_rows:
        return rows, None, 0
    if not n_small_groups:
        return None, rows, n_large_rows
    large_keys = materialize(group_sizes.filter(is_large).select(*keys))
    return (
        _join_preserving_column_order(rows, large_keys, keys, "anti"),
        _join_preserving_column_order(rows, large_keys, keys, "semi"),
        n_large_rows,
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table that has at most one row per key.

    The lookup table is materialized first so that Spark knows its size. Below the broadcast
    threshold it is broadcast, which avoids shuffling ``rows``; above it, Spark uses a shuffle
    join whose skewed partitions adaptive query execution (AQE) can split.
    """
    if keys:
        return _join_preserving_column_order(rows, materialize(lookup), keys, "left")
    lookup_row = lookup.first() or [None] * len(lookup.columns)
    return rows.withColumns(
        {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in zip(lookup.schema, lookup_row)
        }
    )


def colocate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Colocate each key's rows in a few partitions before they are exploded and aggregated.

    With high-cardinality keys, a task otherwise sees only a row or two per key, so partial
    aggregation has no effect and all exploded rows are shuffled. AQE handles hot keys by further
    splitting any partition that exceeds the advisory size.
    """
    if not keys:
        return rows
    salt = F.pmod(F.xxhash64(*map(quoted, rows.columns)), _TASKS_PER_KEY)
    return (
        rows.withColumn("_lot", F.xxhash64(*keys, salt))
        .hint("rebalance", "_lot")
        .drop("_lot")
    )


def repartition_into_equal_ranges(
    rows: DataFrame, order: Sequence[str], n_rows: int, rows_per_task: int
) -> DataFrame:
    """Repartition about ``n_rows`` rows into sorted, equally sized ranges, one per task.

    Use this instead of `colocate_by_key` when even a small input is expensive to process.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        max(n_cores, n_rows // rows_per_task), n_cores * _MAX_TASKS_PER_CORE
    )
    return rows.repartitionByRange(n_partitions, *order).sortWithinPartitions(*order)


def _join_preserving_column_order(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys``, preserving the column order of ``rows``."""
    joined = rows.join(other, list(keys), how)
    return joined.select(*map(quoted, dict.fromkeys([*rows.columns, *joined.columns])))
