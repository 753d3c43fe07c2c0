"""Column selection, validation and renaming. These helpers only inspect the schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from gridtide.functions.names import clean_name, column, is_time_name


class MissingColumnsError(KeyError):
    """Raised when an input is missing required columns."""

    def __str__(self) -> str:
        return self.args[0]


def time_columns(df: DataFrame, candidates: Sequence[str] | None = None) -> list[str]:
    """Return the ``candidates`` that exist or, by default, columns with date- or time-like names."""
    if candidates is None:
        return [name for name in df.columns if is_time_name(name)]
    return [name for name in candidates if name in df.columns]


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names containing ``substring``, in schema order. Raises if none match."""
    matches = [name for name in df.columns if substring in name]
    if not matches:
        raise MissingColumnsError(f"No column name contains {substring!r}")
    return matches


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def require_columns(
    df: DataFrame, cols: Iterable[str], description: str = "the input"
) -> None:
    """Raise `MissingColumnsError` if any of ``cols`` are missing, listing all that are."""
    existing = set(df.columns)
    missing = [name for name in cols if name not in existing]
    if missing:
        raise MissingColumnsError(
            f"Columns absent from {description}: {', '.join(missing)}"
        )


def require_non_empty(cols: Sequence[str], description: str) -> Sequence[str]:
    """Return ``cols``, raising `MissingColumnsError` if it is empty."""
    if not cols:
        raise MissingColumnsError(f"There is no {description} column")
    return cols


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim column names and remove non-ASCII characters."""
    return df.toDF(*map(clean_name, df.columns))


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first. Case-insensitive, like Spark."""
    first_seen: dict[str, tuple[int, str]] = {}
    for index, name in enumerate(df.columns):
        first_seen.setdefault(name.lower(), (index, name))
    indexed_df = df.toDF(*map(str, range(len(df.columns))))
    return indexed_df.select(
        *[column(str(index)).alias(name) for index, name in first_seen.values()]
    )


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of ``df`` with the ``extra_ddl`` fields appended, e.g. for UDF output."""
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)])


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping any that are None."""
    return reduce(DataFrame.unionByName, (df for df in dfs if df is not None))
