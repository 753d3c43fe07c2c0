"""Jobs that profile and validate export files before ingestion."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.cells import missing_to_null, parse_number, parse_time
from gridtide.functions.names import ENERGY_UNIT, PRICE_UNIT, header_unit
from gridtide.operators.cleaning import evaluate_once
from gridtide.operators.columns import MissingColumnsError
from gridtide.plans.exports.refine import EMPTY, is_kept, lines_with_times
from gridtide.sources.deliveries import read_delivery
from gridtide.sources.export_files import (
    SOUND,
    cell_at,
    data_lines,
    first_column_no,
    is_duplicate_header,
    sound_files,
    with_listing_count,
)
from gridtide.sources.export_folders import DECIMAL_COMMA_FOLDER
from gridtide.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

# Maps a file name substring to the cleaned header prefixes that downstream jobs require.
REQUIRED_HEADERS = {
    "Day-ahead_prices": [
        "Germany/Luxembourg [/MWh]",
        "Belgium [/MWh]",
        "France [/MWh]",
    ],
    "Actual_generation": ["Total [MWh]"],
    "physical_flows": [
        "Netherlands (export) [MWh]",
        "Netherlands (import) [MWh]",
        "France (export) [MWh]",
        "France (import) [MWh]",
        "Switzerland (export) [MWh]",
        "Switzerland (import) [MWh]",
    ],
}

_MAX_FILES_IN_MESSAGE = 20


def export_folder_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each file can be processed and how many lines the refine step would keep.

    The result is also written to the ``status`` table.
    """
    is_data_line = F.col("line_no").isNotNull()
    counts = {
        "n_lines": F.count_if(is_data_line),
        "missing_times": F.sum(
            F.when(is_data_line, F.size(F.filter("times", F.isnull))).otherwise(0)
        ),
        "kept_lines": F.count_if(is_data_line & is_kept()),
    }
    is_valid = F.col("status") == SOUND
    file_status = (
        F.when(~is_valid, F.col("status"))
        .when(F.col("kept_lines") == 0, EMPTY)
        .otherwise("ok")
    )
    report = (
        lines_with_times(read_delivery(spark, data_dir).pieces, keep_lineless=True)
        .withColumn("n_time_columns", F.array_size("time_nos"))
        .groupBy("file_id", "folder", "status", "n_columns", "n_time_columns")
        .agg(*[F.when(is_valid, count).alias(name) for name, count in counts.items()])
        .withColumn("status", file_status)
    )
    report = with_listing_count(report, data_dir).select(
        "file_id",
        "folder",
        "status",
        "sightings",
        "n_columns",
        "n_time_columns",
        *counts,
    )
    return OutputFolder(spark, output_dir).store("status", report)


def export_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each valid export with their cleaned name, role and unit."""

    def describe_column(header: Column) -> Column:
        name = header["clean_name"]
        role = (
            F.when(header["is_time"], "time")
            .when(name.contains(PRICE_UNIT), "price")
            .when(name.contains(ENERGY_UNIT), "energy")
            .otherwise("other")
        )
        return (
            header.dropFields("is_time")
            .withField("role", role)
            .withField("unit", header_unit(header["raw_name"]))
            .withField("is_repeat", is_duplicate_header(header))
        )

    files = read_delivery(spark, data_dir).files
    return files.select("file_id", F.inline(F.transform("columns", describe_column)))


def infer_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from a full scan rather than a sample.

    Files that use a decimal comma are excluded.
    """
    delivery = read_delivery(spark, data_dir).filter(
        F.col("folder") != DECIMAL_COMMA_FOLDER
    )
    cell = F.col("cell")
    is_number = F.col("is_number")
    n_values = F.count(cell)
    n_numbers = F.count_if(is_number)
    inferred_type = (
        F.when(n_values == 0, "empty")
        .when(F.count(F.when(~is_number, parse_time("cell"))) == n_values, "timestamp")
        .when(n_numbers < n_values, "string")
        .when(F.bool_or(cell.contains(".")), "double")
        .otherwise("integer")
    )
    return (
        data_lines(delivery.pieces, keep_lineless=True)
        .select(
            "file_id",
            "line_no",
            "cells",
            F.explode("columns.column_no").alias("column_no"),
        )
        .withColumn("cell", missing_to_null(cell_at(F.col("column_no"))))
        .select("*", evaluate_once({"is_number": parse_number("cell").isNotNull()}))
        .groupBy("file_id", "column_no")
        .agg(
            inferred_type.alias("inferred_type"),
            n_values.alias("n_values"),
            (F.count("line_no") - n_values).alias("n_gaps"),
            F.count_if(is_number & cell.contains(",")).alias("n_grouped"),
        )
    )


def required_columns_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate that each price, generation and flow export has its required columns.

    Results are written to ``findings``, and files with missing columns to ``lacking``.
    With ``strict``, any missing column fails the job.
    """
    headers_by_marker = [
        F.when(F.col("file_name").contains(marker), F.lit(names))
        for marker, names in REQUIRED_HEADERS.items()
    ]

    def find_column(name: Column) -> Column:
        column_no = first_column_no(
            lambda header: header["clean_name"].startswith(name)
        )
        return F.struct(name.alias("required_name"), column_no.alias("column_no"))

    required = F.flatten(F.array_compact(F.array(*headers_by_marker)))
    files = read_delivery(spark, data_dir).files.withColumn("required", required)
    findings = (
        sound_files(files.filter(F.size("required") > 0))
        .withColumn("found", F.transform("required", find_column))
        .withColumn("file_ok", F.forall("found.column_no", F.isnotnull))
        .select("file_id", "file_name", F.inline("found"), "file_ok")
    )
    out = OutputFolder(spark, output_dir)
    findings = out.store("findings", findings)
    missing_columns = F.sort_array(F.collect_list("required_name")).alias("absent")
    failures = findings.filter(F.col("column_no").isNull())
    report_missing_columns(
        out, failures.groupBy("file_id", "file_name").agg(missing_columns), strict
    )
    return findings.drop("file_name")


def report_missing_columns(out: OutputFolder, files: DataFrame, strict: bool) -> None:
    """Write files with missing columns to ``lacking``, then warn, or raise if ``strict``."""
    report = out.store("lacking", files.select("file_id", "file_name", "absent"))
    preview = report.orderBy("file_name", "file_id").head(_MAX_FILES_IN_MESSAGE)
    if not preview:
        return
    details = "; ".join(
        f"{name} (file {file_id}): {', '.join(missing)}"
        for file_id, name, missing in preview
    )
    summary = f"{report.count()} file(s) lack required columns; all are in {out.path('lacking')}"
    if strict:
        raise MissingColumnsError(f"{summary}. {details}")
    log.warning("%s", summary)
