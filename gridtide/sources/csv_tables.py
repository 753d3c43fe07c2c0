"""Read CSV files of any size as one table, line by line so that no cell is dropped or merged.

To process many small files individually, see `gridtide.sources.export_files`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.cells import DECIMAL_POINT, NumberFormat
from gridtide.functions.csv_text import (
    QUOTED_COMMA_DIALECT,
    SEMICOLON_DIALECT,
    Dialect,
    format_number,
)
from gridtide.functions.names import column
from gridtide.operators.cleaning import evaluate_once, with_inferred_types
from gridtide.operators.groups import range_partition_and_sort, estimate_num_partitions
from gridtide.sources import filesystem
from gridtide.sources.scratch import materialize

# Sort keys that restore the original line order of `text_lines`.
LINE_ORDER = ("_path", "_split", "_serial")
# Lineage columns of `read_columns`: file path, increasing ID within the file, modification time.
SOURCE_COLUMNS = ("_path", "_serial", "_modified")


def text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each non-empty ``line`` with its `LINE_ORDER` keys and its file's ``_modified`` time."""
    paths = paths if isinstance(paths, list | tuple) else [paths]
    text_df = spark.read.text(list(map(filesystem.literal, paths)), lineSep="\n")
    return text_df.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_serial"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("_modified"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
        ).alias("line"),
    ).filter(F.col("line") != "")


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], separator: str | None = None
) -> DataFrame:
    """Read all columns as strings, named after their headers. See `read_columns`."""
    return read_columns(spark, paths, str, separator).drop(*SOURCE_COLUMNS)


def read_columns(
    spark: SparkSession,
    paths: str | Sequence[str],
    map_header: Callable[[str], str | None],
    separator: str | None = None,
) -> DataFrame:
    """Read the columns whose headers ``map_header`` maps to a name, preceded by `SOURCE_COLUMNS`.

    Each file has its own header. Columns are matched by name, case-insensitively; duplicate names
    resolve to the first occurrence, and missing columns are null. Repeated header lines are
    skipped. A line with too many cells or an unclosed quote fails the job.

    Quoting is only supported for comma-separated files. If no separator is given, it is a semicolon
    when the header contains one (a raw export), and a comma otherwise.
    """

    def split_line(line: Column) -> Column:
        if separator:
            return Dialect(separator, quoted=separator == ",").split(line)
        is_raw = F.col("header").contains(";")
        return F.when(is_raw, SEMICOLON_DIALECT.split(line)).otherwise(
            QUOTED_COMMA_DIALECT.split(line)
        )

    lines = text_lines(spark, paths)
    first_line = F.min_by("line", F.struct(*LINE_ORDER[1:])).alias("header")
    headers = lines.groupBy("_path").agg(first_line)
    headers = materialize(headers.withColumn("titles", split_line(F.col("header"))))
    positions = (
        headers.select(F.posexplode("titles"))
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    headers_by_name: dict[str, list[str]] = {}
    for _, header in sorted(positions.select("pos", "col").collect()):
        if name := map_header(header):
            canonical_name = next(
                (other for other in headers_by_name if other.lower() == name.lower()),
                name,
            )
            headers_by_name.setdefault(canonical_name, []).append(header)

    first_positions = [
        F.array_min(
            F.array_remove(
                F.array(*[F.array_position("titles", v) for v in variants]), 0
            )
        )
        for variants in headers_by_name.values()
    ]
    layouts = headers.select(
        "_path",
        "header",
        F.size("titles").alias("width"),
        F.array(*first_positions).alias("places"),
    )
    parse_error = F.raise_error(
        F.format_string("%s has a broken line: %s", "_path", "line")
    )
    validated_cells = F.when(
        F.array_size("cells") <= F.col("width"), F.col("cells")
    ).otherwise(parse_error)
    selected_cells = F.transform(
        "places", lambda pos: F.get("checked", pos.cast("int") - 1)
    )
    return (
        lines.join(layouts, "_path")
        .filter(F.col("line") != F.col("header"))
        .select("*", evaluate_once({"cells": split_line(F.col("line"))}))
        .select("*", evaluate_once({"checked": validated_cells}))
        .select(*SOURCE_COLUMNS, evaluate_once({"picked": selected_cells}))
        .select(
            *SOURCE_COLUMNS,
            *[
                F.expr(f"nullif(picked[{i}], '')").alias(name)
                for i, name in enumerate(headers_by_name)
            ],
        )
    )


def read_typed_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: str | None = None,
    number_format: NumberFormat = DECIMAL_POINT,
    time_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV files, parsing time columns and inferring the other types from all their values."""
    return with_inferred_types(
        read_csv(spark, paths, separator), number_format, time_columns
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a folder of CSV part files that `read_typed_csv` can read back."""
    formatted = {
        name: format_number(column(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    df.withColumns(formatted).write.mode(mode).options(
        header=True,
        quote='"',
        escape='"',
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)


def write_lines(lines: DataFrame, sort_column: str, header: str, path: str) -> None:
    """Overwrite a folder with the ``csv_line`` values, sorted across part files in name order.

    Each part starts with the header. ``lines`` is read several times and should be materialized.
    """
    n_lines = lines.count()
    sorted_df = range_partition_and_sort(
        lines, estimate_num_partitions(lines.sparkSession, n_lines), sort_column
    )
    # The low 33 bits of a generated ID are the row index within its partition.
    sorted_df = sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    partition_header = F.when(F.col("_serial") % (1 << 33) == 0, header)
    text_df = sorted_df.select(F.concat_ws("\n", partition_header, "csv_line"))
    if not n_lines:
        text_df = lines.sparkSession.range(1, numPartitions=1).select(F.lit(header))
    text_df.write.mode("overwrite").text(path)
