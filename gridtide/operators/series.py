"""Exact, skew-tolerant window functions over series of any length.

A window partitioned by key processes each series in a single task. This is optimal for the short
series that make up most tables, but stalls the job when one hot key holds a third of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.periods import to_seconds
from gridtide.operators.columns import union_all
from gridtide.operators.groups import (
    join_lookup,
    range_partition_and_sort,
    split_by_group_size_with_count,
    estimate_num_partitions,
)
from gridtide.session import max_group_rows
from gridtide.sources.scratch import materialize

Derive = Callable[[WindowSpec], Mapping[str, Column]]
Step = Callable[[DataFrame], DataFrame]

# Use several chunks per task so that hash partitioning distributes a long series evenly.
_CHUNKS_PER_TASK = 8
# Time block length as a multiple of the lookback. This bounds the fraction of replicated rows.
_LOOKBACKS_PER_BLOCK = 16


@dataclass(frozen=True)
class Series:
    """Rows with a total ordering within each key.

    Each short series uses a single window partition. Long series are sorted across the cluster,
    indexed, and split into equal-sized chunks, each of which receives the overlapping rows or
    running aggregates it needs from earlier chunks. Both strategies produce the same values.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    short: DataFrame | None
    long: DataFrame | None
    chunk_rows: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        sized_by: DataFrame | None = None,
    ) -> Series:
        """Build a series from ``df``; ``order`` must have no ties. See `split_by_group_size`."""
        short, long, n_long = split_by_group_size_with_count(df, keys, sized_by)
        if long is not None:
            long = _with_position(
                long, keys, order, estimate_num_partitions(df.sparkSession, n_long)
            )
        chunk_rows = max(1, max_group_rows(df.sparkSession) // _CHUNKS_PER_TASK)
        return cls(keys, order, short, long, chunk_rows)

    @classmethod
    def of_short(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> Series:
        """Like `of`, but skip the group size check. Every series must fit in a single task."""
        return cls(keys, order, df, None, 1)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        return union_all(
            [self.short, None if self.long is None else self.long.drop("_position")]
        )

    def with_columns(self, **columns: Column) -> Series:
        """Add columns that depend only on the current row."""
        return self._apply(
            lambda df: df.withColumns(columns), lambda df: df.withColumns(columns)
        )

    def numbered(self, name: str) -> Series:
        """Add a zero-based row number within each key."""
        position = (F.row_number().over(self._whole) - 1).cast("long")
        return self._apply(
            lambda short_df: short_df.withColumn(name, position),
            lambda long_df: long_df.withColumn(name, F.col("_position")),
        )

    def chunked(self, name: str) -> Series:
        """Add each row's chunk index, or -1 for rows in a short series."""
        return self._apply(
            lambda short_df: short_df.withColumn(name, F.lit(-1).cast("long")),
            lambda long_df: long_df.withColumn(
                name, self._chunk_of(F.col("_position"))
            ),
        )

    def framed(self, lookback: int, *steps: Derive) -> Series:
        """Add each step's window columns. The combined lookback is limited to ``lookback`` rows."""

        def apply_steps(df: DataFrame, window: WindowSpec) -> DataFrame:
            for window_fn in steps:
                df = df.withColumns(window_fn(window))
            return df

        def apply_with_overlap(long_df: DataFrame) -> DataFrame:
            chunk = self._chunk_of(F.col("_position"))
            last_chunk = self._chunk_of(F.col("_position") + lookback)
            copies = long_df.withColumn(
                "_chunk", F.explode(F.sequence(chunk, last_chunk))
            )
            return (
                apply_steps(copies, self._chunked)
                .filter(F.col("_chunk") == chunk)
                .drop("_chunk")
            )

        return self._apply(
            lambda short_df: apply_steps(short_df, self._whole), apply_with_overlap
        )

    def carried(self, name: str, value: Column) -> Series:
        """Add a forward-filled copy of ``value``, with unbounded lookback."""
        return self._accumulated(
            name,
            value,
            running=lambda col: F.last(col, ignorenulls=True),
            per_chunk=F.max_by(value, F.when(value.isNotNull(), F.col("_position"))),
            merge=lambda previous, current: F.coalesce(current, previous),
        )

    def summed(self, name: str, value: Column) -> Series:
        """Add the cumulative sum of ``value``, including the current row."""
        return self._accumulated(
            name,
            value,
            running=F.sum,
            per_chunk=F.sum(value),
            merge=lambda previous, current: F.coalesce(
                previous + current, current, previous
            ),
        )

    def _accumulated(
        self,
        name: str,
        value: Column,
        running: Callable[[Column], Column],
        per_chunk: Column,
        merge: Callable[[Column, Column], Column],
    ) -> Series:
        def expanding(window: WindowSpec, offset: int) -> WindowSpec:
            return window.rowsBetween(Window.unboundedPreceding, offset)

        def scan_chunks(long_df: DataFrame) -> DataFrame:
            chunks = long_df.withColumn("_chunk", self._chunk_of(F.col("_position")))
            chunk_key = [*self.keys, "_chunk"]
            preceding_chunks = expanding(
                Window.partitionBy(*self.keys).orderBy("_chunk"), -1
            )
            prefix_aggregates = (
                chunks.groupBy(*chunk_key)
                .agg(per_chunk.alias("_carry"))
                .withColumn("_carry", running(F.col("_carry")).over(preceding_chunks))
            )
            merged = merge(
                F.col("_carry"), running(value).over(expanding(self._chunked, 0))
            )
            accumulated = join_lookup(chunks, prefix_aggregates, chunk_key).withColumn(
                name, merged
            )
            return accumulated.drop("_chunk", "_carry")

        cumulative = running(value).over(expanding(self._whole, 0))
        return self._apply(
            lambda short_df: short_df.withColumn(name, cumulative), scan_chunks
        )

    def _apply(self, short_fn: Step, long_fn: Step) -> Series:
        return replace(
            self,
            short=None if self.short is None else short_fn(self.short),
            long=None if self.long is None else long_fn(self.long),
        )

    def _chunk_of(self, position: Column) -> Column:
        return F.floor(position / self.chunk_rows)

    @property
    def _whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def _chunked(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_chunk").orderBy("_position")


def with_time_range_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_seconds: int,
    window_fn: Derive,
) -> DataFrame:
    """Add window columns over range frames in seconds. Timestamps must be unique per key.

    Each series is partitioned into time blocks, with the end of each replicated into the next.
    """
    block_seconds = lookback_seconds * _LOOKBACKS_PER_BLOCK
    block = F.floor(F.col("_second") / block_seconds)
    last_block = F.floor((F.col("_second") + lookback_seconds) / block_seconds)
    return (
        df.withColumn("_second", to_seconds(F.col(time_col)))
        .withColumn("_block", F.explode(F.sequence(block, last_block)))
        .withColumns(window_fn(Window.partitionBy(*keys, "_block").orderBy("_second")))
        .filter(F.col("_block") == block)
        .drop("_second", "_block")
    )


def _with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    num_partitions: int,
) -> DataFrame:
    sorted_df = range_partition_and_sort(df, num_partitions, *keys, *order)
    # Materialize because range partition boundaries are sampled and may change on recomputation.
    partitioned = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *keys,
            "_range",
            (running_count - F.col("_rows") - F.col("_first")).alias("_shift"),
        )
    )
    return (
        join_lookup(partitioned, offsets, [*keys, "_range"])
        .withColumn("_position", F.col("_serial") + F.col("_shift"))
        .drop("_range", "_serial", "_shift")
    )
