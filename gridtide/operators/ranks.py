"""Exact medians and other order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.names import column, quoted
from gridtide.operators.columns import union_all
from gridtide.operators.groups import join_lookup, split_by_group_size
from gridtide.operators.series import Series
from gridtide.sources.scratch import materialize


def median_name(name: str) -> str:
    """Return the output column name that `group_medians` uses for the median of ``name``."""
    return f"median_{name}"


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return one row per key and distinct non-null value, ranked among the key's ``n`` values.

    ``n_below`` counts smaller values and ``n_through`` counts smaller or equal ones. Duplicates
    are counted before the shuffle, so each value is sorted once however often it occurs. If
    given, ``weight`` is each row's frequency weight.
    """
    count_expr = (F.count("*") if weight is None else F.sum(weight)).alias("count")
    value_counts = materialize(
        df.dropna(subset=value_col).groupBy(*keys, value_col).agg(count_expr)
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("count").alias("n"))
    cumulative = (
        Series.of(value_counts, keys, [value_col])
        .summed("n_through", F.col("count"))
        .rows()
    )
    return (
        join_lookup(cumulative, group_sizes, keys)
        .withColumn("n_below", F.col("n_through") - F.col("count"))
        .drop("count")
    )


def compute_medians_by_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Compute the exact ``median`` per key using `rank_distinct_values`, omitting all-null groups."""
    is_middle = (F.col("n_below") * 2 <= F.col("n")) & (
        F.col("n_through") * 2 >= F.col("n")
    )
    middle_values = rank_distinct_values(df, keys, value_col, weight).filter(is_middle)
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    beside: Sequence[Column] = (),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact median of each of ``cols`` per key, plus the aggregates in ``beside``.

    For an even count, the median is the mean of the two middle values. Groups that fit in one
    task are sorted in memory; larger groups use `compute_medians_by_rank`.
    """
    small_df, large_df = split_by_group_size(df, keys, sized_by, held_columns=len(cols))
    if small_df is not None:
        small_df = small_df.groupBy(*keys).agg(*map(_sorted_values, cols), *beside)
        small_df = small_df.withColumns(
            {median_name(name): _median_of_sorted(median_name(name)) for name in cols}
        )
    if large_df is not None:
        aggregated = large_df.groupBy(*keys).agg(F.count("*").alias("_rows"), *beside)
        large_df = join_lookup(
            aggregated, _large_group_medians(large_df, keys, cols), keys
        ).drop("_rows")
    return union_all([small_df, large_df])


def _sorted_values(name: str) -> Column:
    return F.expr(
        f"sort_array(collect_list({quoted(name)})) AS {quoted(median_name(name))}"
    )


def _median_of_sorted(name: str) -> Column:
    values = quoted(name)
    lower, upper = (f"get({values}, int((size({values}) - {k}) DIV 2))" for k in (1, 0))
    return F.expr(f"{lower} / 2 + {upper} / 2")


def _large_group_medians(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    values = F.array(*[column(name).cast("double") for name in cols])
    unpivoted = df.select(*keys, F.posexplode(values).alias("_column", "_value"))
    medians = compute_medians_by_rank(unpivoted, [*keys, "_column"], "_value")
    return medians.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("_column") == index, F.col("median"))).alias(
                median_name(name)
            )
            for index, name in enumerate(cols)
        ]
    )
