"""Correlation studies of prices and other measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.operators.columns import require_non_empty, require_columns
from gridtide.operators.correlation import (
    TOP_COUNT,
    complete_case_matrix,
    correlation_matrix,
    join_correlation_matrix,
    rank_by_abs_correlation,
)
from gridtide.operators.joins import build_join_prefilter, suffix_duplicate_columns
from gridtide.plans.datasets.quality import quarantine_times
from gridtide.sources.catalog import (
    HOME_ZONE,
    INTERVAL_KEY,
    Catalog,
    get_measure_columns,
)
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.scratch import materialize

_ZONE_ALIASES = {"a": "zone_a", "b": "zone_b"}
_MEASURE_ALIASES = {"a": "measure_a", "b": "measure_b"}


def study_zone_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate the prices of all bidding zones per market and write the ``matrix`` table."""
    catalog = Catalog(spark, data_dir)
    zones = require_non_empty(catalog.measures("day_ahead_prices"), "price")
    matrix = correlation_matrix(catalog.typed("day_ahead_prices"), ["market_id"], zones)
    return OutputFolder(spark, output_dir).store(
        "matrix", matrix.withColumnsRenamed(_ZONE_ALIASES)
    )


def study_feature_correlation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zone: str = HOME_ZONE,
) -> DataFrame:
    """Correlate each market's zones and rank the top ten by absolute correlation with ``zone``.

    Uses complete rows only. Writes the full result to ``matrix`` and the ranked rows to ``top``.
    """
    catalog = Catalog(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    require_columns(catalog.raw("day_ahead_prices"), [zone], "day_ahead_prices")
    zones = catalog.measures("day_ahead_prices")
    prices = materialize(catalog.typed("day_ahead_prices").select("market_id", *zones))
    is_candidate = (F.col("a") == zone) & (F.col("b") != zone)
    rank = rank_by_abs_correlation(["market_id", is_candidate], ["b"])
    matrix = (
        complete_case_matrix(prices, ["market_id"], zones)
        .withColumn("abs_corr", F.abs("corr"))
        .withColumn("top_rank", F.when(is_candidate & (rank <= TOP_COUNT), rank))
        .withColumnsRenamed(_ZONE_ALIASES)
    )
    matrix = output.store("matrix", matrix)
    output.store(
        "top",
        matrix.dropna(subset="top_rank").sortWithinPartitions("market_id", "top_rank"),
    )
    return matrix


def study_consumption_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Correlate each area's zone prices and consumption measures and write the ``matrix`` table.

    Rows with an unparseable start timestamp are quarantined in ``unreadable_times`` and fail the
    job if ``strict`` is set.
    """
    catalog = Catalog(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    datasets = ["day_ahead_prices", "actual_consumption"]
    quarantine_times(catalog, output, datasets, strict)
    return output.store("matrix", _correlate_datasets(catalog, datasets, ["area_id"]))


def study_balancing_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate prices, balancing energy and operator costs across all areas and write ``matrix``.

    Costs are monthly, so the join matches only the first timestamp of each month. For full-month
    aggregates, see `monthly_costs_and_prices`.
    """
    datasets = ["operator_costs", "day_ahead_prices", "balancing_energy"]
    matrix = _correlate_datasets(Catalog(spark, data_dir), datasets, keys=[])
    return OutputFolder(spark, output_dir).store("matrix", matrix)


def _correlate_datasets(
    catalog: Catalog, datasets: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Correlate all measures in ``datasets``, which must list the coarsest-grained one first."""
    join_prefilter = build_join_prefilter(catalog.typed(datasets[0], []), *INTERVAL_KEY)
    tables = {name: catalog.typed(name).filter(join_prefilter) for name in datasets}
    join_inputs = {
        f"_{name}": df.select(*INTERVAL_KEY, *get_measure_columns(df))
        for name, df in tables.items()
    }
    matrix = join_correlation_matrix(
        suffix_duplicate_columns(join_inputs, INTERVAL_KEY), INTERVAL_KEY, keys
    )
    return matrix.withColumnsRenamed(_MEASURE_ALIASES)
