"""Type inference for string columns, null filtering and deduplication."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.cells import (
    DECIMAL_POINT,
    NumberFormat,
    missing_to_null,
    is_missing,
    parse_number,
    parse_time,
)
from gridtide.functions.names import column, quoted
from gridtide.operators.columns import time_columns


def evaluate_once(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive expressions in a generator so that each is evaluated once per row.

    Predicate pushdown copies a projected expression into every filter pushed past it, including
    the null checks that Spark infers for join keys. It does not inline a generator's output.
    """
    return F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    )


def with_parsed_times(
    raw_df: DataFrame, time_cols: Sequence[str] | None = None
) -> DataFrame:
    """Parse the time columns of an all-string DataFrame; unparseable values become null."""
    return raw_df.withColumns(
        {name: parse_time(name) for name in time_columns(raw_df, time_cols)}
    )


def with_inferred_types(
    raw_df: DataFrame,
    number_format: NumberFormat = DECIMAL_POINT,
    time_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Infer and apply column types for an all-string DataFrame, using a full scan.

    Time columns are parsed. Any other column becomes a double if all its non-missing values are
    numeric, and otherwise stays a string. Missing values become null in both cases.
    """
    other_cols = [
        name for name in raw_df.columns if name not in time_columns(raw_df, time_cols)
    ]
    parsed = {name: parse_number(name, number_format) for name in other_cols}
    count_exprs = [
        F.count_if(~is_missing(column(name)) & parsed[name].isNull())
        for name in other_cols
    ]
    non_numeric_counts = raw_df.agg(*count_exprs).first() if other_cols else []
    typed_cols = {
        name: missing_to_null(column(name)) if n_non_numeric else parsed[name]
        for name, n_non_numeric in zip(other_cols, non_numeric_counts)
    }
    return with_parsed_times(raw_df.withColumns(typed_cols), time_cols)


def drop_empty_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where all of ``cols`` are null. Does nothing if ``cols`` is empty."""
    return df.dropna(how="all", subset=[quoted(name) for name in cols]) if cols else df


def drop_incomplete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.dropna(how="any", subset=[quoted(name) for name in cols])


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Spark applies the rank limit within each task before the shuffle, so even a heavily
    duplicated key sends only one row per task to its reducer.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.desc(name) for name in order_by])
    ranked = df.withColumn("_age", F.row_number().over(window))
    return ranked.filter(F.col("_age") == 1).drop("_age")
