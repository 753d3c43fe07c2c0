"""Cross-border flows and their relationship to prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.cells import get_number_format, parse_number
from gridtide.functions.frames import ROWS_PER_DAY, rolling_mean
from gridtide.operators.columns import require_non_empty, require_columns
from gridtide.operators.regression import fit_lines, predict_at
from gridtide.operators.series import Series
from gridtide.sources.catalog import DIRECTIONS, INTERVAL_KEY, Catalog
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.scratch import materialize

STUDIED_BORDERS = ("netherlands", "france", "switzerland")


def study_border_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    borders: Sequence[str] = STUDIED_BORDERS,
    decimal: str = ".",
) -> DataFrame:
    """Unpivot each area's exports and imports per border and write the ``series`` table.

    ``decimal`` is the decimal separator used in the raw flow values.
    """
    flow_columns = {
        f"{border}_{direction}": (border, direction)
        for border in borders
        for direction in DIRECTIONS
    }
    flow_structs = [
        F.struct(
            F.lit(border).alias("border"),
            F.lit(direction).alias("direction"),
            F.col(f"{name}_mwh").alias("mwh"),
        )
        for name, (border, direction) in flow_columns.items()
    ]
    catalog = Catalog(spark, data_dir)
    require_columns(catalog.raw("physical_flows"), flow_columns, "physical_flows")
    parsed_flows = {
        f"{name}_mwh": parse_number(name, get_number_format(decimal))
        for name in flow_columns
    }
    series = (
        catalog.timed("physical_flows", [], **parsed_flows)
        .select("*", F.inline(F.array(*flow_structs)))
        .select("row_id", "border", "direction", *INTERVAL_KEY, "mwh")
    )
    return OutputFolder(spark, output_dir).store("series", series)


def study_flows_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zone: str | None = None,
    flow: str | None = None,
) -> DataFrame:
    """Regress each area's price on a physical flow, with 24-row rolling means of both.

    ``zone`` and ``flow`` default to their table's first measure. Writes ``series`` and ``lines``.
    """
    catalog = Catalog(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    prices = _load_measure(catalog, "day_ahead_prices", zone, "price")
    return _analyze_price_flow_relation(
        prices, _load_measure(catalog, "physical_flows", flow, "flow"), "flow", output
    )


def study_exchanges_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zone: str | None = None,
    flow: str | None = None,
) -> DataFrame:
    """Regress each area's price on a scheduled exchange, with 24-row rolling means of both.

    ``zone`` and ``flow`` default to their table's first measure. Writes ``series`` and ``lines``.
    """
    catalog = Catalog(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    prices = _load_measure(catalog, "day_ahead_prices", zone, "price")
    exchanges = _load_measure(catalog, "scheduled_exchanges", flow, "scheduled")
    return _analyze_price_flow_relation(prices, exchanges, "scheduled", output)


def _load_measure(
    catalog: Catalog, dataset: str, measure: str | None, alias: str
) -> DataFrame:
    """Load one measure as ``alias`` and flag rows where any measure has a numeric value."""
    measures = require_non_empty(catalog.measures(dataset), alias)
    measure = measure or measures[0]
    # `coalesce` short-circuits on the first non-null value, so the other columns are rarely parsed.
    has_number = F.coalesce(*map(parse_number, measures)).isNotNull()
    return catalog.timed(dataset, [measure], has_number=has_number).select(
        *INTERVAL_KEY,
        F.col("row_id").alias(f"{alias}_row_id"),
        F.col(measure).alias(alias),
        F.col("has_number").alias(f"{alias}_has_number"),
    )


def _analyze_price_flow_relation(
    prices: DataFrame, flows: DataFrame, flow_column: str, output: OutputFolder
) -> DataFrame:
    row_id_columns = ["price_row_id", f"{flow_column}_row_id"]
    joined_df = materialize(
        prices.join(flows, list(INTERVAL_KEY))
        .filter(F.col("price_has_number") | F.col(f"{flow_column}_has_number"))
        .select(*row_id_columns, *INTERVAL_KEY, "price", flow_column)
    )
    regressions = fit_lines(
        joined_df.withColumnsRenamed({flow_column: "x", "price": "y"}), ["area_id"]
    )
    regressions = output.store(
        "lines", regressions.select("area_id", "n", "slope", "intercept")
    )

    def build_rolling_means(window: WindowSpec) -> dict[str, Column]:
        return {
            f"rolling_{name}": rolling_mean(F.col(name), window, ROWS_PER_DAY)
            for name in ("price", flow_column)
        }

    area_series = Series.of(joined_df, ["area_id"], ["start_ts", *row_id_columns])
    rolling_df = area_series.framed(ROWS_PER_DAY, build_rolling_means).rows()
    fitted_df = rolling_df.join(regressions, "area_id", "left").select(
        *rolling_df.columns,
        "n",
        "slope",
        "intercept",
        predict_at(F.col(flow_column)).alias("fitted"),
    )
    return output.store("series", fitted_df)
