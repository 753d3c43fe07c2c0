"""Joins between interval tables on their start time."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import constant_array

# Frequency weight column: the number of identical rows that a row represents.
COPIES = "copies"

_MASK_BUCKETS = 1024


def join_on_time(
    left: DataFrame, others: Mapping[str, DataFrame], on: Sequence[str]
) -> DataFrame:
    """Apply `join_all` to tables that may share column names; ``others`` is keyed by suffix."""
    return join_all(suffix_duplicate_columns({"": left, **others}, on), on)


def suffix_duplicate_columns(
    tables: Mapping[str, DataFrame], on: Sequence[str]
) -> list[DataFrame]:
    """Append each table's suffix to non-key columns whose names appear in an earlier table.

    Renaming before the join keeps column names independent of the join order that Spark picks.
    """
    renamed, seen = [], set()
    for suffix, table in tables.items():
        cols = [
            name + suffix if name.lower() in seen else name for name in table.columns
        ]
        renamed.append(table.toDF(*cols))
        seen |= {name.lower() for name in cols if name not in on}
    return renamed


def join_all(tables: Iterable[DataFrame], on: Sequence[str]) -> DataFrame:
    """Inner-join tables from left to right on equal keys and time.

    Time grains are not aligned: an hourly row matches only the 15-minute row with the same start
    time. Duplicate join keys fan out, and nulls never match. All joins use the same join key, so
    each table is shuffled at most once.
    """
    return reduce(lambda joined, table: joined.join(table, list(on)), tables)


def join_with_duplicate_counts(
    tables: Iterable[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Like `join_all`, but return distinct rows with their duplicate count in `COPIES`.

    Duplicates are counted before the join, so a row that appears a million times on each side
    produces one joined row instead of a trillion.
    """
    counted = {
        f"_copies_{index}": table.groupBy(*table.columns).count()
        for index, table in enumerate(tables)
    }
    joined = join_all(
        (df.withColumnRenamed("count", name) for name, df in counted.items()), on
    )
    return joined.withColumn(COPIES, math.prod(map(F.col, counted))).drop(*counted)


def build_join_prefilter(coarse_df: DataFrame, key: str, time_col: str) -> Column:
    """Build a predicate that keeps every row whose key and time match a row in ``coarse_df``.

    It checks three bitmasks, for the minutes, hours and days of the month in ``coarse_df``, so
    false positives are possible. Against an hourly table it drops three in four 15-minute rows
    before they are parsed or shuffled, without assuming anything about the table's grain. Keys
    are hashed into a fixed number of buckets with separate masks, so an outlier timestamp makes
    the filter less selective for only a few other keys.
    """
    bucket = F.pmod(F.hash(F.col(key).cast("long")), _MASK_BUCKETS)
    fields = [F.minute(time_col), F.hour(time_col), F.dayofmonth(time_col)]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), field) for field in fields
    ]
    masks = [[0] * len(bits)] * _MASK_BUCKETS
    for bucket_id, *bucket_masks in (
        coarse_df.groupBy(bucket).agg(*map(F.bit_or, bits)).collect()
    ):
        masks[bucket_id] = [mask or 0 for mask in bucket_masks]
    minute_matches, hour_matches, day_matches = (
        bit.bitwiseAND(constant_array(field_masks, "long")[bucket]) != 0
        for bit, field_masks in zip(bits, zip(*masks))
    )
    return minute_matches & hour_matches & day_matches
