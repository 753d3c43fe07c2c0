"""Resampling to gap-free hourly, daily and weekly time grids.

Rows are aggregated before the shuffle. Missing periods are generated in chunks across the cluster,
since a single outlier date in the year 9999 adds seventy million hourly periods to its key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import select_by_key
from gridtide.functions.names import quoted
from gridtide.functions.periods import (
    GRAIN_SECONDS,
    GRAINS,
    from_seconds,
    period_label,
    to_seconds,
)
from gridtide.session import shuffle_partitions
from gridtide.sources.scratch import materialize

_STEPS_PER_CHUNK = 4096
# Observed periods are tracked in a bitmap of 64-bit words (longs).
_STEPS_PER_WORD = 64


def mean_aggregates(cols: Sequence[str]) -> list[Column]:
    """Return an ``avg`` expression for each column, aliased to its original name."""
    return [F.expr(f"avg({quoted(name)}) AS {quoted(name)}") for name in cols]


def resample(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    aggregates: Sequence[Column],
    grains: Sequence[str] = GRAINS,
    timestamps_df: DataFrame | None = None,
    store_holes: bool = False,
    gather: bool = False,
) -> DataFrame:
    """Aggregate to one row per key, ``grain`` and ``period`` over each key's full time range.

    All grains are aggregated directly from the input rows in one pass. Missing periods are filled
    with nulls. They are detected from ``timestamps_df``, a cheap-to-scan table with the same keys
    and times as ``rows``; if it is omitted, the aggregates are materialized and used instead. Set
    ``store_holes`` to materialize the missing periods when the result is read several times.

    Partial aggregation does not help when there is about one row per period. With ``gather``,
    rows are repartitioned by short time ranges instead, which colocates adjacent periods and
    makes gap detection cheap.
    """
    labels = {
        grain: period_label(F.col(time), grain).alias("period") for grain in grains
    }
    # With a single grain, add the grain column last to avoid shuffling a constant.
    is_single_grain = len(grains) == 1
    if is_single_grain:
        series_keys, label, step_seconds = (
            list(keys),
            labels[grains[0]],
            GRAIN_SECONDS[grains[0]],
        )
    else:
        grain_structs = [
            F.struct(F.lit(grain).alias("grain"), labels[grain]) for grain in grains
        ]
        series_keys, label = [*keys, "grain"], F.inline(F.array(*grain_structs))
        step_seconds = select_by_key(F.col("grain"), GRAIN_SECONDS)

    def with_period(df: DataFrame) -> DataFrame:
        return df.filter(F.col(time).isNotNull()).select("*", label)

    labelled = with_period(rows)
    if gather:
        word_index = F.floor(
            to_seconds(F.col("period")) / step_seconds / _STEPS_PER_WORD
        )
        labelled = labelled.withColumn("_word", word_index).repartition(
            *series_keys, "_word"
        )
        periods = (
            labelled.groupBy(*series_keys, "_word", "period")
            .agg(*aggregates)
            .drop("_word")
        )
    else:
        periods = labelled.groupBy(*series_keys, "period").agg(*aggregates)
    if timestamps_df is None:
        periods = materialize(periods)
    observed = periods if timestamps_df is None else with_period(timestamps_df)
    missing = find_missing_periods(observed, series_keys, "period", step_seconds)
    if store_holes:
        missing = materialize(missing)
    grid = periods.unionByName(missing, allowMissingColumns=True)
    if not is_single_grain:
        return grid
    cols = list(map(quoted, grid.columns))
    return grid.select(
        *cols[: len(keys)], F.lit(grains[0]).alias("grain"), *cols[len(keys) :]
    )


def fill_missing_periods(
    periods: DataFrame, keys: Sequence[str], period_col: str, step_seconds: Column | int
) -> DataFrame:
    """Add a null-filled row for each missing period. ``periods`` should be materialized."""
    return periods.unionByName(
        find_missing_periods(periods, keys, period_col, step_seconds),
        allowMissingColumns=True,
    )


def find_missing_periods(
    periods: DataFrame, keys: Sequence[str], period_col: str, step_seconds: Column | int
) -> DataFrame:
    """Return the keys and periods that are missing between each key's first and last period."""
    seconds = to_seconds(F.col(period_col))
    steps = periods.select(
        *keys,
        F.floor(seconds / step_seconds).alias("_step"),
        F.pmod(seconds, step_seconds).alias("_phase"),
    )
    step_ranges = steps.groupBy(*keys).agg(
        F.min("_step").alias("_first"),
        F.max("_step").alias("_last"),
        F.min("_phase").alias("_phase"),
    )

    def to_chunk_index(step_col: str) -> Column:
        return F.floor(F.col(step_col) / _STEPS_PER_CHUNK)

    chunk_indices = F.sequence(to_chunk_index("_first"), to_chunk_index("_last"))
    expected_chunks = step_ranges.withColumn("_piece", F.explode(chunk_indices))
    word_index = F.floor(F.col("_step") / _STEPS_PER_WORD)
    step_bit = F.expr(f"shiftleft(1L, int(pmod(_step, {_STEPS_PER_WORD})))")
    observed_words = (
        steps.groupBy(
            *keys, to_chunk_index("_step").alias("_piece"), word_index.alias("_word")
        )
        .agg(F.bit_or(step_bit).alias("_bits"))
        .select(*keys, "_piece", F.struct("_word", "_bits").alias("_marks"))
    )
    observed_mask = F.coalesce(F.try_element_at("_present", word_index), F.lit(0))
    bounds = [F.max(name).alias(name) for name in ("_first", "_last", "_phase")]
    chunk_start = F.col("_piece") * _STEPS_PER_CHUNK
    chunk_steps = F.sequence(
        F.greatest("_first", chunk_start),
        F.least("_last", chunk_start + _STEPS_PER_CHUNK - 1),
    )
    # Repartition by a hash: given the grouping keys directly, Spark would eliminate this shuffle
    # and coalesce the few rows before they are exploded.
    chunk_hash = F.xxhash64(*keys, "_piece")
    return (
        expected_chunks.unionByName(observed_words, allowMissingColumns=True)
        .groupBy(*keys, "_piece")
        .agg(F.map_from_entries(F.collect_list("_marks")).alias("_present"), *bounds)
        .repartition(shuffle_partitions(periods.sparkSession), chunk_hash)
        .withColumn("_step", F.explode(chunk_steps))
        .filter(observed_mask.bitwiseAND(step_bit) == 0)
        .select(
            *keys,
            from_seconds(F.col("_step") * step_seconds + F.col("_phase")).alias(
                period_col
            ),
        )
    )


def compute_seasonal_profile(
    rows: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Compute the count and ``mean`` of a value by hour of day and by ISO week, across all years.

    ``kind`` is 'hour' or 'week', and ``bucket`` is the hour or week number.
    """
    buckets = F.create_map(
        F.lit("hour"), F.hour(time), F.lit("week"), F.weekofyear(time)
    )
    return (
        rows.filter(F.col(time).isNotNull() & F.col(value).isNotNull())
        .select(*keys, value, F.explode(buckets).alias("kind", "bucket"))
        .groupBy(*keys, "kind", "bucket")
        .agg(F.count("*").alias("n"), F.avg(value).alias("mean"))
    )
