"""Jobs that unpivot exports with varying headers into a typed table with one row per reading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.cells import NumberFormat, is_missing, parse_number, parse_time
from gridtide.functions.csv_text import QUOTED_COMMA_DIALECT, SEMICOLON_DIALECT
from gridtide.functions.names import ENERGY_UNIT, START_HEADER
from gridtide.functions.periods import month_start
from gridtide.operators.cleaning import evaluate_once
from gridtide.operators.columns import union_all
from gridtide.sources.catalog import has_start
from gridtide.sources.deliveries import Delivery, open_delivery, read_delivery
from gridtide.sources.export_files import (
    SOUND,
    cell_at,
    data_lines,
    first_column_no,
    is_duplicate_header,
)
from gridtide.sources.export_folders import DECIMAL_COMMA_FOLDER, RAW_FOLDER
from gridtide.sources.outputs import OutputFolder


def load_raw_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all raw exports into the ``readings`` table, partitioned by month.

    Rejected records are written to ``quarantine`` with a reason: malformed files, files without
    a start column, lines without a valid start time, and unparseable cells.
    """
    out = OutputFolder(spark, output_dir)
    with open_delivery(spark, data_dir, RAW_FOLDER, SEMICOLON_DIALECT) as delivery:
        readings_by_month = (
            readings(delivery.pieces)
            .select(
                "file_id",
                "line_no",
                "measure",
                "area_id",
                "start_ts",
                "value",
                "is_junk",
            )
            .withColumn("month", month_start(F.col("start_ts")))
            .hint("rebalance", "month")
        )
        stored = out.store("readings", readings_by_month, partition_by=["month"])
        out.store("quarantine", _build_rejected_records(delivery))
    return stored.drop("month")


def load_decimal_comma_files(
    spark: SparkSession, data_dir: str, *, decimal: str = ","
) -> DataFrame:
    """Read the energy columns of flow exports with decimal commas (``12,5``), one row per cell."""
    parsed = read_delivery(
        spark, data_dir, DECIMAL_COMMA_FOLDER, QUOTED_COMMA_DIALECT
    ).pieces
    start_column_no = first_column_no(
        lambda header: F.trim(header["raw_name"]) == START_HEADER
    )
    energy_columns = F.filter(
        "columns", lambda header: header["raw_name"].contains(ENERGY_UNIT)
    )
    return _explode_cells(
        data_lines_with_start(parsed, start_column_no, energy_columns)
    ).select(
        "file_id",
        "line_no",
        "column_no",
        F.trim("raw_name").alias("measure"),
        "start_ts",
        parse_number("cell", NumberFormat(decimal, thousands=None)).alias("mwh"),
    )


def readings(parsed: DataFrame) -> DataFrame:
    """Unpivot lines with a valid start time into one row per measure, keeping file-level columns.

    Measures are columns with a unit in their header. For duplicate headers, the first is used.
    """
    return (
        _explode_cells(_measure_lines(parsed).filter(has_start()))
        .withColumnRenamed("clean_name", "measure")
        .withColumn("value", parse_number("cell"))
        .withColumn("is_junk", F.col("value").isNull() & ~is_missing(F.col("cell")))
    )


def _start_column_no() -> Column:
    return first_column_no(lambda header: header["clean_name"] == START_HEADER)


def _measure_lines(parsed: DataFrame) -> DataFrame:
    measures = F.filter(
        "columns",
        lambda header: header["clean_name"].contains("[")
        & ~is_duplicate_header(header),
    )
    return data_lines_with_start(parsed, _start_column_no(), measures).filter(
        F.col("start_no").isNotNull()
    )


def data_lines_with_start(
    parsed: DataFrame, start_column_no: Column, columns: Column
) -> DataFrame:
    """Return data lines with a parsed ``start_ts`` and ``columns`` set to the given selection."""
    return (
        data_lines(
            parsed.withColumns({"start_no": start_column_no, "columns": columns})
        )
        .withColumn("start_text", cell_at(F.col("start_no")))
        .select("*", evaluate_once({"start_ts": parse_time("start_text")}))
    )


def _explode_cells(lines: DataFrame) -> DataFrame:
    return lines.select("*", F.inline("columns")).withColumn(
        "cell", cell_at(F.col("column_no"))
    )


def _build_rejected_records(delivery: Delivery) -> DataFrame:
    def build_record(
        line_no: Column, measure: Column, reason: Column, text: Column
    ) -> list[Column]:
        return [
            F.col("file_id"),
            F.col("file_name"),
            line_no.cast("long").alias("line_no"),
            measure.cast("string").alias("measure"),
            reason.alias("reason"),
            text.cast("string").alias("text"),
        ]

    null, line_no = F.lit(None), F.col("line_no")
    is_start_missing = (F.col("status") == SOUND) & _start_column_no().isNull()
    file_error = F.coalesce(
        "problem", F.when(is_start_missing, f"no {START_HEADER} column")
    )
    invalid_files = delivery.files.filter(file_error.isNotNull())
    invalid_lines = _measure_lines(delivery.pieces).filter(~has_start())
    invalid_cells = readings(delivery.pieces).filter("is_junk")
    return union_all(
        [
            invalid_files.select(build_record(null, null, file_error, null)),
            invalid_lines.select(
                build_record(
                    line_no, null, F.lit("no start"), F.array_join("cells", ";")
                )
            ),
            invalid_cells.select(
                build_record(
                    line_no, F.col("measure"), F.lit("junk cell"), F.col("cell")
                )
            ),
        ]
    )
