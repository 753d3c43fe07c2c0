"""Pearson correlation between columns, in long format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import row_non_null_count
from gridtide.functions.moments import correlation, paired_moments
from gridtide.functions.names import column, quoted
from gridtide.operators.groups import join_lookup
from gridtide.operators.joins import COPIES
from gridtide.operators.pair_moments import join_moments, table_moments
from gridtide.sources.scratch import materialize

TOP_COUNT = 10
# Round before ranking so that ties do not depend on floating-point summation order.
_RANK_DECIMALS = 9


def compute_moments_by_key(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `paired_moments` of ``x`` and ``y`` per key, weighted by `COPIES` if present.

    Spark's numerically stable aggregates do not support weights, so rows with the same weight
    are aggregated first. The few partial aggregates are then merged around their pooled mean.
    """
    moments = paired_moments(F.col("x"), F.col("y"))
    if COPIES not in pairs.columns:
        return pairs.groupBy(*keys).agg(*moments)

    weight = F.col(COPIES) * F.col("n")
    key_window = Window.partitionBy(*keys)

    def pooled_mean(mean_col: str) -> Column:
        return F.try_divide(
            F.sum(weight * F.col(mean_col)).over(key_window),
            F.sum(weight).over(key_window),
        )

    dx = F.col("mean_x") - F.col("centre_x")
    dy = F.col("mean_y") - F.col("centre_y")
    between_group_terms = {"sxx": dx * dx, "syy": dy * dy, "sxy": dx * dy}
    return (
        pairs.groupBy(*keys, COPIES)
        .agg(*moments)
        .withColumns(
            {"centre_x": pooled_mean("mean_x"), "centre_y": pooled_mean("mean_y")}
        )
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("n"),
            F.max("centre_x").alias("mean_x"),
            F.max("centre_y").alias("mean_y"),
            *[
                F.sum(F.col(COPIES) * F.col(name) + weight * term).alias(name)
                for name, term in between_group_terms.items()
            ],
            *[F.min(name).alias(name) for name in ("min_x", "min_y")],
            *[F.max(name).alias(name) for name in ("max_x", "max_y")],
        )
    )


def correlation_matrix(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Compute ``n`` and ``corr`` for each key and ordered pair of columns ``a`` and ``b``.

    Each pair uses the rows where both values are present (pairwise deletion). With no keys, the
    full matrix is returned even for empty input.
    """
    return _to_correlation_matrix(table_moments(df, keys, cols), keys, cols)


def join_correlation_matrix(
    sides: Sequence[DataFrame], on: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute `correlation_matrix` over the join of ``sides`` without performing the join.

    Covers every column except the join keys.
    """
    cols = [name for side in sides for name in side.columns if name not in on]
    return _to_correlation_matrix(join_moments(sides, on, keys), keys, cols)


def complete_case_matrix(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Compute `correlation_matrix` using only complete rows (listwise deletion).

    A column that is entirely null for a key is excluded from that key's matrix; otherwise none
    of the key's rows would be complete.
    """
    populated_names = [F.when(F.count(quoted(name)) > 0, name) for name in cols]
    populated_by_key = materialize(
        df.groupBy(*keys).agg(
            F.array_compact(F.array(*populated_names)).alias("_reported")
        )
    )
    is_complete = row_non_null_count(cols) == F.size("_reported")
    # Null out incomplete rows instead of dropping them, so that a key with no complete rows still
    # gets a matrix, with n = 0.
    flagged = join_lookup(df, populated_by_key, keys).withColumn(
        "_is_complete", is_complete
    )
    masked = flagged.withColumns(
        {name: F.when(F.col("_is_complete"), column(name)) for name in cols}
    )
    return (
        join_lookup(correlation_matrix(masked, keys, cols), populated_by_key, keys)
        .filter(F.array_contains("_reported", F.col("a")))
        .filter(F.array_contains("_reported", F.col("b")))
        .drop("_reported")
    )


def compute_target_moments(
    df: DataFrame, keys: Sequence[str], target: str, cols: Sequence[str]
) -> DataFrame:
    """Compute the `paired_moments` of the target (x) and each of ``cols`` (y).

    Returns one row per key and column ``name``. Also supports streaming DataFrames.
    """
    unpivoted = df.select(
        *keys, quoted(target), F.posexplode(_to_double_array(cols)).alias("_i", "_y")
    )
    return (
        unpivoted.groupBy(*keys, "_i")
        .agg(*paired_moments(column(target), F.col("_y")))
        .withColumn("name", F.lit(list(cols))[F.col("_i")])
        .drop("_i")
    )


def rank_by_abs_correlation(
    partition_by: Sequence[Column | str], tie_breakers: Sequence[str]
) -> Column:
    """Rank each group's rows from 1 by descending absolute ``corr``, nulls last."""
    abs_corr_desc = F.round(F.abs("corr"), _RANK_DECIMALS).desc_nulls_last()
    return F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(abs_corr_desc, *tie_breakers)
    )


def _to_correlation_matrix(
    moments: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    i = F.col("i")
    j = F.col("j")
    labels = F.lit(list(cols))
    corr = F.when(i == j, F.signum(correlation())).otherwise(correlation())
    symmetric_pairs = F.array(
        F.struct(labels[i].alias("a"), labels[j].alias("b")),
        F.struct(labels[j].alias("a"), labels[i].alias("b")),
    )
    return moments.select(
        *keys, F.inline(F.array_distinct(symmetric_pairs)), "n", corr.alias("corr")
    )


def _to_double_array(cols: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in cols)})")
