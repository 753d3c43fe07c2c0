"""Jobs that refine and transform a single export that is too large for one Spark task.

They apply the logic of `refine_exports` and `transform_exports` to one file, or one folder of part
files, and write the same output lines as a folder of part files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.cells import get_number_format, parse_time
from gridtide.functions.csv_text import QUOTED_COMMA_DIALECT, Dialect
from gridtide.plans.datasets.quality import UnreadableTimeError
from gridtide.plans.exports.refine import fail_at_first_broken, refine_delivery
from gridtide.plans.exports.transform import CellRules, transform_delivery
from gridtide.sources.deliveries import Delivery, large_delivery
from gridtide.sources.export_files import cell_at, data_lines
from gridtide.sources.export_folders import RAW_FOLDER, REFINED_FOLDER
from gridtide.sources.outputs import OutputFolder


def refine_large_export(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    *,
    separator: str = ";",
    times: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Sort a large raw export by time, write it as ``refined_<name>`` and return its lines.

    ``times`` names the timestamp columns when they cannot be inferred from the headers. Quoted
    cells are supported only with a comma separator. A malformed file fails the job, as does an
    unparseable timestamp when ``strict`` is set.
    """
    dialect = Dialect(separator, quoted=separator == ",")
    delivery = large_delivery(spark, path, RAW_FOLDER, dialect, times)
    fail_at_first_broken(delivery.files)
    if strict:
        _raise_on_unreadable_time(delivery)
    return refine_delivery(delivery, OutputFolder(spark, output_dir)).drop("file_id")


def transform_large_export(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    *,
    scale: bool = True,
    decimal: str = ".",
    plain_headers: bool = False,
) -> DataFrame:
    """Impute and scale a large refined export into ``transformed_<name>`` and return its cells.

    ``plain_headers`` also trims the headers and removes non-ASCII characters. A malformed file
    fails the job.
    """
    delivery = large_delivery(spark, path, REFINED_FOLDER, QUOTED_COMMA_DIALECT)
    fail_at_first_broken(delivery.files)
    rules = CellRules(scale, get_number_format(decimal))
    header_field = "clean_name" if plain_headers else "raw_name"
    cells = transform_delivery(
        delivery, OutputFolder(spark, output_dir), rules, header_field
    )
    return cells.drop("file_id")


def _raise_on_unreadable_time(delivery: Delivery) -> None:
    invalid = (
        data_lines(delivery.in_lines)
        .select("line_no", "cells", F.inline("columns"))
        .withColumn("cell", cell_at(F.col("column_no")))
        .filter(
            F.col("is_time") & F.col("cell").isNotNull() & parse_time("cell").isNull()
        )
        .orderBy("line_no", "column_no")
        .first()
    )
    if invalid:
        raise UnreadableTimeError(
            f"Unreadable time in {invalid.raw_name}: {invalid.cell} (data line {invalid.line_no})"
        )
