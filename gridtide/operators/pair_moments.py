"""Pairwise column moments for a single table, or for a join without performing it.

Each task reduces its rows to partial moments per key and column pair using NumPy, and Spark merges
them around their pooled means. Rows are never exploded by the number of pairs.

Each pair uses the rows where both values are present. Results contain the column indices
``i <= j`` and the `gridtide.functions.moments.paired_moments` of those columns as x and y.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.names import double_columns_ddl, column
from gridtide.operators.columns import extend_schema, union_all
from gridtide.operators.groups import (
    join_lookup,
    colocate_by_key,
    estimate_num_partitions,
)
from gridtide.sources.scratch import materialize

_PARTIAL_MOMENTS = ("mean_x", "mean_y", "sxx", "sxy", "min_x", "max_x")
_ROWS_PER_LOT = 20_000


def table_moments(
    rows: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Compute pairwise moments of ``cols``. With no keys, returns rows even for empty input."""
    values = [
        column(name).cast("double").alias(f"_value_{i}") for i, name in enumerate(cols)
    ]
    x_bounds = [F.lit(0).alias("_first"), F.lit(len(cols)).alias("_end")]
    rows = colocate_by_key(rows.select(*keys, *values, *x_bounds), keys)
    return _aggregate_moments(
        rows.sortWithinPartitions(*keys) if keys else rows, keys, len(cols)
    )


def join_moments(
    sides: Sequence[DataFrame], on: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute `table_moments` over the inner join of ``sides``.

    Covers every column except the join keys ``on``, in order.

    With duplicate join keys, each row on one side matches every row with that key on the others.
    Summed over those matches, the other sides contribute only their counts and means. Each row
    therefore gets a single summary of its join key, however many duplicates or corrections exist.

    The summaries and the moments share one sort. Each key's rows are hashed into buckets by join
    key, and the bucket count scales with the key's row count to keep task size bounded.
    """
    cols_by_side = [[name for name in side.columns if name not in on] for side in sides]
    offsets = [0, *accumulate(map(len, cols_by_side))]
    side_by_col = [
        side_index for side_index, cols in enumerate(cols_by_side) for _ in cols
    ]
    col_indices = range(len(side_by_col))

    def align_schema(side_index: int) -> DataFrame:
        side_cols = dict(
            enumerate(map(column, cols_by_side[side_index]), start=offsets[side_index])
        )
        values = [
            side_cols.get(i, F.lit(None)).cast("double").alias(f"_own_{i}")
            for i in col_indices
        ]
        return sides[side_index].select(*on, F.lit(side_index).alias("_side"), *values)

    rows = materialize(
        union_all(map(align_schema, range(len(sides)))).dropna(subset=list(on))
    )
    side = F.col("_side")
    sizes = [F.col(f"_size_{s}") for s in range(len(sides))]
    bucket_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / _ROWS_PER_LOT).alias("_lots")
    )
    bucketed = join_lookup(rows, bucket_counts, keys).withColumn(
        "_lot", F.pmod(F.xxhash64(*on), "_lots")
    )
    partitioned = bucketed.repartition(
        estimate_num_partitions(rows.sparkSession, rows.count()), *keys, "_lot"
    )
    join_key_window = Window.partitionBy(*dict.fromkeys([*keys, "_lot", *on]))
    matched = partitioned.select(
        "*",
        *[
            F.count_if(side == s).over(join_key_window).alias(f"_size_{s}")
            for s in range(len(sides))
        ],
        *[
            F.count(f"_own_{i}").over(join_key_window).alias(f"_count_{i}")
            for i in col_indices
        ],
        *[
            F.avg(f"_own_{i}").over(join_key_window).alias(f"_mean_{i}")
            for i in col_indices
        ],
    ).where(F.least(*sizes) > 0)
    n_matches = math.prod(
        F.when(side == s, 1).otherwise(size) for s, size in enumerate(sizes)
    )
    weighted = matched.withColumn("_partners", n_matches).selectExpr(
        *keys,
        f"array{tuple(offsets)}[_side] AS _first",
        f"array{tuple(offsets)}[_side + 1] AS _end",
        *[
            f"if(_side = {s}, _own_{i}, _mean_{i}) AS _value_{i}"
            for i, s in enumerate(side_by_col)
        ],
        *[
            f"if(_side = {s}, _partners, _partners div _size_{s} * _count_{i}) AS _weight_{i}"
            for i, s in enumerate(side_by_col)
        ],
    )
    return _aggregate_moments(weighted, keys, len(col_indices))


def _aggregate_moments(rows: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Compute partial moments and merge them per key and column pair.

    Each row contributes its columns in ``[_first, _end)`` as x, paired with every column as y.
    A key's rows should be contiguous so that each batch contains few keys.
    """
    keys = list(keys)
    if not keys:
        placeholder = rows.sparkSession.range(1, numPartitions=1)
        placeholder = placeholder.select(
            F.lit(0).alias("_first"), F.lit(width).alias("_end")
        )
        rows = rows.unionByName(placeholder, allowMissingColumns=True)
    partials = _partial_moments(rows, keys, width)

    n, pair_keys = F.col("n"), [*keys, "i", "j"]
    ordered_pair_window = Window.partitionBy(*pair_keys, "x_no")
    pooled_means = {
        f"centre_{axis}": F.try_divide(
            F.sum(n * F.col(f"mean_{axis}")).over(ordered_pair_window),
            F.sum(n).over(ordered_pair_window),
        )
        for axis in "xy"
    }
    dx = F.col("mean_x") - F.col("centre_x")
    dy = F.col("mean_y") - F.col("centre_y")

    def when_x_is(index_col: str, value: Column) -> Column:
        return F.when((F.col("x_no") == F.col(index_col)) & (n > 0), value)

    def build_axis_aggregates(axis: str, index_col: str) -> list[Column]:
        return [
            F.max(when_x_is(index_col, F.col("centre_x"))).alias(f"mean_{axis}"),
            F.sum(when_x_is(index_col, F.col("sxx") + n * dx * dx)).alias(
                f"s{axis}{axis}"
            ),
            F.min(when_x_is(index_col, F.col("min_x"))).alias(f"min_{axis}"),
            F.max(when_x_is(index_col, F.col("max_x"))).alias(f"max_{axis}"),
        ]

    return (
        partials.withColumns(
            {"i": F.least("x_no", "y_no"), "j": F.greatest("x_no", "y_no")}
        )
        .repartition(*pair_keys)
        .withColumns(pooled_means)
        .groupBy(pair_keys)
        .agg(
            F.coalesce(F.sum(when_x_is("i", n)), F.lit(0)).alias("n"),
            F.sum(when_x_is("i", F.col("sxy") + n * dx * dy)).alias("sxy"),
            *build_axis_aggregates("x", "i"),
            *build_axis_aggregates("y", "j"),
        )
    )


def _partial_moments(rows: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Compute moments per batch, key and ordered column pair, centred on the batch means."""
    value_cols = [f"_value_{i}" for i in range(width)]
    weight_cols = [name for name in rows.columns if name.startswith("_weight_")]

    def compute_moments(
        x: np.ndarray, y: np.ndarray, weight: np.ndarray
    ) -> list[np.ndarray]:
        n = weight.sum(axis=1)
        mean_x, mean_y = (
            (weight * arr).sum(axis=1) / np.maximum(n, 1) for arr in (x, y)
        )
        dx, dy = x - mean_x[:, None], y - mean_y[:, None]
        weighted_dx, is_paired = weight * dx, weight > 0
        x_for_min = np.where(is_paired, x, np.inf)
        x_for_max = np.where(is_paired, x, -np.inf)
        sums = [(weighted_dx * dx).sum(axis=1), (weighted_dx * dy).sum(axis=1)]
        return [n, mean_x, mean_y, *sums, x_for_min.min(axis=1), x_for_max.max(axis=1)]

    def reduce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (*key, start, end), group in batch.groupby([*keys, "_first", "_end"]):
                values = np.ascontiguousarray(group[value_cols].to_numpy(float).T)
                is_present, values = ~np.isnan(values), np.nan_to_num(values)
                weight = is_present * (
                    group[weight_cols].fillna(0).to_numpy(np.int64).T
                    if weight_cols
                    else 1
                )
                x_range = range(start, end)
                results = [
                    compute_moments(values[i], values, weight * is_present[i])
                    for i in x_range
                ]
                x_indices, y_indices = np.divmod(
                    np.arange(start * width, end * width), width
                )
                moments = dict(
                    zip(("n", *_PARTIAL_MOMENTS), map(np.concatenate, zip(*results)))
                )
                yield pd.DataFrame(
                    dict(zip(keys, key))
                    | {"x_no": x_indices, "y_no": y_indices}
                    | moments
                )

    moments_ddl = f"x_no INT, y_no INT, n LONG, {double_columns_ddl(_PARTIAL_MOMENTS)}"
    return rows.mapInPandas(
        reduce_batches, extend_schema(rows.select(keys), moments_ddl)
    )
