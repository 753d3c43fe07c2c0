"""Jobs that extract time series directly from export files, resolving columns per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.cells import DECIMAL_COMMA, get_number_format, parse_number
from gridtide.functions.names import PRICE_UNIT, START_HEADER
from gridtide.plans.exports.inspection import REQUIRED_HEADERS, report_missing_columns
from gridtide.plans.exports.readings import data_lines_with_start
from gridtide.sources.catalog import has_start
from gridtide.sources.deliveries import read_delivery
from gridtide.sources.export_files import (
    cell_at,
    first_column_no,
    is_duplicate_header,
    sound_files,
)
from gridtide.sources.export_folders import (
    DECIMAL_COMMA_FOLDER,
    RAW_FOLDER,
    REFINED_FOLDER,
)
from gridtide.sources.outputs import OutputFolder

_FLOW_FILE_MARKER = "physical_flows"


def mean_price_by_unit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Average the price columns of each export line and write the result to ``mean_prices``.

    Price columns are identified by unit, which excludes volumes and costs. For duplicate headers,
    the first is used. Files without a price column are listed in ``lacking``; with ``strict``
    they fail the job.
    """
    out = OutputFolder(spark, output_dir)
    files = read_delivery(spark, data_dir).filter(
        F.col("folder").isin(RAW_FOLDER, REFINED_FOLDER)
    )
    price_columns = F.filter(
        "columns",
        lambda header: header["clean_name"].contains(PRICE_UNIT)
        & ~is_duplicate_header(header),
    )
    start_column_no = first_column_no(
        lambda header: header["clean_name"] == START_HEADER
    )
    with files.transform(sound_files).cached() as delivery:
        files_without_prices = delivery.files.filter(F.size(price_columns) == 0)
        report_missing_columns(
            out, files_without_prices.withColumn("absent", F.lit([PRICE_UNIT])), strict
        )
        # Data is partitioned by file ID, so the groupBy needs no shuffle unless a file is large.
        mean_prices = (
            data_lines_with_start(delivery.pieces, start_column_no, price_columns)
            .withColumn("cell", F.explode(F.transform("columns.column_no", cell_at)))
            .withColumn("price", parse_number("cell"))
            .groupBy("file_id", "line_no", "area_id", "start_ts")
            .agg(
                F.count("*").cast("int").alias("n_columns"),
                F.count("price").cast("int").alias("n_prices"),
                F.avg("price").alias("avg_price"),
            )
        )
        return out.store("mean_prices", mean_prices)


def border_flows_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    decimal: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract exports and imports per border from flow files into the ``series`` table.

    The ``decimal`` separator defaults to a comma in the ``decimal_comma`` folder and a point
    elsewhere. Files missing the start column or a flow column are listed in ``lacking``; with
    ``strict`` they fail the job.
    """
    out = OutputFolder(spark, output_dir)
    files = read_delivery(spark, data_dir).filter(
        F.col("file_name").contains(_FLOW_FILE_MARKER)
    )

    def resolve_flow_column(prefix: str) -> Column:
        border, direction = prefix.lower().replace("(", "").replace(")", "").split()[:2]
        column_no = first_column_no(
            lambda header: header["clean_name"].startswith(prefix)
        )
        fields = {
            "title": prefix,
            "border": border,
            "direction": direction,
            "column_no": column_no,
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    flow_columns = F.array(
        *map(resolve_flow_column, REQUIRED_HEADERS[_FLOW_FILE_MARKER])
    )
    start_column_no = first_column_no(
        lambda header: F.trim(header["raw_name"]) == START_HEADER
    )
    missing_flows = F.filter(flow_columns, lambda flow: flow["column_no"].isNull())[
        "title"
    ]
    missing = F.array_compact(
        F.array_prepend(missing_flows, F.when(start_column_no.isNull(), START_HEADER))
    )
    if decimal:
        mwh = parse_number("cell", get_number_format(decimal))
    else:
        comma_value = parse_number("cell", DECIMAL_COMMA)
        point_value = parse_number("cell")
        mwh = F.when(F.col("folder") == DECIMAL_COMMA_FOLDER, comma_value).otherwise(
            point_value
        )

    validated = files.transform(
        lambda parsed: sound_files(parsed).withColumn("absent", missing)
    )
    with validated.cached() as delivery:
        has_all_columns = F.size("absent") == 0
        report_missing_columns(out, delivery.files.filter(~has_all_columns), strict)
        series = (
            data_lines_with_start(
                delivery.pieces.filter(has_all_columns), start_column_no, flow_columns
            )
            .filter(has_start())
            .select("*", F.inline("columns"))
            .withColumn("cell", cell_at(F.col("column_no")))
            .withColumn("mwh", mwh)
            .select(
                "file_id",
                "line_no",
                "border",
                "direction",
                "area_id",
                "start_ts",
                "mwh",
            )
        )
        return out.store("series", series)
