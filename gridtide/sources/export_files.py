"""Read and parse many small CSV exports, each with its own header, as one row per file.

A *files* DataFrame has ``file_id``, ``area_id``, ``file_name``, ``location``, ``content`` and
``received_at``. It is read from a folder of exports or from a data folder's ``export_files`` table.
All files are processed in one Spark job, and a corrupt file is flagged by its status instead of
raising an exception. Each file is one row, so it must fit in a task's memory; jobs read their files
through `gridtide.sources.deliveries`, which reads larger ones line by line.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.csv_text import (
    QUOTED_COMMA_DIALECT,
    SEMICOLON_DIALECT,
    Dialect,
    split_lines,
)
from gridtide.functions.names import clean_header, is_time_header
from gridtide.operators.cleaning import evaluate_once
from gridtide.sources import filesystem
from gridtide.sources.catalog import repartition_single_file, table_path
from gridtide.sources.export_folders import RAW_FOLDER

EXPORT_TABLE = "export_files"
EXPORT_SCHEMA = (
    "file_id LONG, market_id LONG, area_id LONG, folder STRING, file_name STRING, "
    "content STRING, received_at TIMESTAMP_NTZ"
)
SOUND = "sound"
BROKEN = "broken"
IGNORED = "ignored"


class CorruptFileError(ValueError):
    """Raised when a job configured to fail on corrupt files encounters one."""


def has_export_table(spark: SparkSession, source: str) -> bool:
    """Return whether ``source`` is a data folder with an ``export_files`` table."""
    return filesystem.exists(spark, table_path(source, EXPORT_TABLE))


def read_export_listings(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Read all listings in the ``export_files`` table, optionally filtered by ``folder``."""
    path = table_path(source, EXPORT_TABLE)
    listings = spark.read.schema(EXPORT_SCHEMA).parquet(path)
    if folder:
        listings = listings.filter(F.col("folder") == folder)
    return with_location(repartition_single_file(listings, path, "file_id"))


def read_exports(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return `read_export_listings` deduplicated by ``file_id``."""
    return read_export_listings(spark, source, folder).dropDuplicates(["file_id"])


def with_listing_count(files: DataFrame, source: str) -> DataFrame:
    """Add each file's listing count as ``sightings``; always 1 if there is no export table."""
    spark = files.sparkSession
    if not has_export_table(spark, source):
        return files.withColumn("sightings", F.lit(1).cast("long"))
    counts = (
        read_export_listings(spark, source)
        .groupBy("file_id")
        .agg(F.count("*").alias("sightings"))
    )
    return files.join(counts, "file_id")


def with_location(df: DataFrame) -> DataFrame:
    """Add a per-file output folder as ``location``, since file names are not unique."""
    return df.withColumn("location", F.format_string("%d/%d", "area_id", "file_id"))


def split_cells(line: Column, dialect: Dialect | None) -> Column:
    """Split a line into cells. If no dialect is given, infer it from the row's ``folder``."""
    if dialect:
        return dialect.split(line)
    is_raw = F.col("folder") == RAW_FOLDER
    return F.when(is_raw, SEMICOLON_DIALECT.split(line)).otherwise(
        QUOTED_COMMA_DIALECT.split(line)
    )


def parse_files(
    files: DataFrame,
    dialect: Dialect | None = None,
    time_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace each file's ``content`` with its parsed header, data lines and validation status.

    ``status`` is 'ignored' unless the name ends in ``.csv``, 'broken' if there is a ``problem``,
    and 'sound' otherwise. Valid files have ``columns``, one struct per header cell, and ``lines``,
    the cells of their ``n_lines`` data lines. By default, the dialect is inferred from ``folder``.
    """

    def build_column_metadata(name: Column, index: Column) -> Column:
        is_time = (
            is_time_header(name) if time_columns is None else name.isin(*time_columns)
        )
        return F.struct(
            (index + 1).alias("column_no"),
            name.alias("raw_name"),
            clean_header(name).alias("clean_name"),
            is_time.alias("is_time"),
        )

    is_csv = F.col("file_name").endswith(".csv")
    csv_rows = F.col("_grid")
    header = F.get(csv_rows, 0)
    max_width = F.array_max(F.transform(csv_rows, F.array_size))
    parse_error = (
        F.when(~is_csv, F.lit(None))
        .when(header.isNull(), "no header line")
        .when(F.exists(csv_rows, F.isnull), "unbalanced quotes")
        .when(max_width > F.size(header), "line longer than the header")
    )
    status = (
        F.when(~is_csv, IGNORED)
        .when(F.col("problem").isNull(), SOUND)
        .otherwise(BROKEN)
    )
    passthrough_columns = [name for name in files.columns if name != "content"]
    all_lines = split_lines(F.col("content"))
    all_cells = F.when(
        is_csv, F.transform(all_lines, lambda line: split_cells(line, dialect))
    )
    return (
        files.select(*passthrough_columns, evaluate_once({"_grid": all_cells}))
        .withColumn("problem", parse_error)
        .select(
            *passthrough_columns,
            status.alias("status"),
            "problem",
            F.when(status == SOUND, F.transform(header, build_column_metadata)).alias(
                "columns"
            ),
            F.when(status == SOUND, F.slice(csv_rows, 2, F.size(csv_rows))).alias(
                "lines"
            ),
            F.when(status == SOUND, F.size(csv_rows) - 1)
            .otherwise(0)
            .cast("long")
            .alias("n_lines"),
        )
    )


def sound_files(parsed: DataFrame) -> DataFrame:
    """Filter the output of `parse_files` to valid files."""
    return parsed.filter(F.col("status") == SOUND)


def data_lines(parsed: DataFrame, keep_lineless: bool = False) -> DataFrame:
    """Explode files into one row per data line, with a 1-based ``line_no`` and its ``cells``.

    With ``keep_lineless``, a file without data lines keeps one row in which both are null. For a
    row that holds only a chunk of its file, ``lines_before`` gives the line number offset.
    """
    line_offset = F.col("lines_before") if "lines_before" in parsed.columns else 0
    explode = F.posexplode_outer if keep_lineless else F.posexplode
    return (
        parsed.select("*", explode("lines").alias("line_no", "cells"))
        .withColumn("line_no", F.col("line_no").cast("long") + line_offset + 1)
        .drop("lines")
    )


def cell_at(column_no: Column) -> Column:
    """Return the cell at 1-based ``column_no``, or null if it is empty or the line is too short."""
    cell = F.get("cells", column_no - 1)
    return F.when(cell != "", cell)


def first_column_no(predicate: Callable[[Column], Column]) -> Column:
    """Return the position of the first of a file's ``columns`` matching ``predicate``, or null."""
    return F.get(F.filter("columns", predicate), 0)["column_no"]


def is_duplicate_header(header: Column) -> Column:
    """Return whether an earlier entry in the file's ``columns`` has the same cleaned name."""
    return (
        F.array_position("columns.clean_name", header["clean_name"])
        < header["column_no"]
    )
