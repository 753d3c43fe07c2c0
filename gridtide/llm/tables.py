"""Helpers for materializing intermediate tables and joining results back to documents."""

from collections.abc import Callable, Mapping, Sequence
from functools import wraps
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import constant_array
from gridtide.functions.names import column
from gridtide.llm.expressions import text
from gridtide.operators.cleaning import evaluate_once
from gridtide.session import set_if_unset
from gridtide.sources import scratch

# Composite key that identifies a document even if its id is null or duplicated. See `text_hash`.
DOCUMENT_KEY = ("doc_id", "version")

# A materialized table has no lineage, so its upstream shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# The low bits of monotonically_increasing_id() hold the row number within the partition.
_ROW_BITS = 33


def materialize(df: DataFrame, folder: str | None = None, **options: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss."""
    spark = df.sparkSession
    folder = folder or scratch.new_folder(spark, "table")
    applied_conf = set_if_unset(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        df.write.options(**options).parquet(folder)
    finally:
        for key in applied_conf:
            spark.conf.unset(key)
    return spark.read.schema(df.schema).parquet(folder)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result, then delete its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch.new_folder(df.sparkSession, "table")
        with scratch.short_lived(df.sparkSession):
            return materialize(step(df, *args, **kwargs), folder)

    return wrapper


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them."""
    return df.drop(*columns).select("*", evaluate_once(columns))


def with_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Expand ``struct`` into the columns ``names``, evaluating it once as `with_computed` does."""
    return df.drop(*names).select("*", F.inline(F.array(struct)).alias(*names))


def text_hash() -> Column:
    """Hash the text. Rows with the same hash and ``doc_id`` are treated as one document."""
    return F.xxhash64(text()).alias("version")


def content_hash(df: DataFrame, seed: int) -> Column:
    """Hash all columns of ``df``, regardless of their types."""
    string_cols = [column(name).cast("string") for name in df.columns]
    return F.xxhash64(F.lit(seed), *string_cols, *[col.isNull() for col in string_cols])


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, which must have at most one row per `DOCUMENT_KEY`, onto ``docs``."""
    result_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    join_key = unused_column_name(docs, "_document")
    keyed_docs = docs.drop(*result_cols).withColumn(
        join_key, F.struct("doc_id", text_hash())
    )
    keyed_results = results.select(
        F.struct(*DOCUMENT_KEY).alias(join_key), *result_cols
    )
    return keyed_docs.join(keyed_results, join_key, how).drop(join_key)


def with_row_ids(df: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique row id column and return the DataFrame and that column's name.

    The ids are materialized with the rows, so a task retry cannot reassign them.
    """
    id_col = unused_column_name(df, "_row")
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id())), id_col


def numbered(df: DataFrame, *sort_cols: Column | str) -> tuple[DataFrame, int]:
    """Add a consecutive zero-based ``number`` in sort order; return the DataFrame and its row count.

    The order must have no ties. The sort is distributed; only one count per partition is collected.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = materialize(
        sorted_df.withColumn("number", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("number", _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    row_number = F.get(constant_array(offsets, "long"), partition_id) + F.col(
        "number"
    ) % (1 << _ROW_BITS)
    return indexed_df.withColumn("number", row_number), offsets[-1]
