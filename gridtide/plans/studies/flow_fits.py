"""Confidence bands and robust fits for each area's regression of price on net export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.operators.bootstrap import bootstrap_band
from gridtide.operators.joins import join_with_duplicate_counts
from gridtide.operators.pair_moments import join_moments
from gridtide.operators.regression import confidence_band
from gridtide.operators.robust import fit_huber_lines
from gridtide.sources.catalog import HOME_ZONE, INTERVAL_KEY, Catalog


def flow_price_band(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Regress price on physical net export per area, with a 95% confidence band at 100 points."""
    join_inputs = _load_join_inputs(Catalog(spark, data_dir), "physical_flows", zone)
    moments = join_moments(join_inputs, INTERVAL_KEY, ["area_id"]).filter("i < j")
    return confidence_band(moments, ["area_id"])


def bootstrap_exchange_band(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE, resamples: int = 1000
) -> DataFrame:
    """Bootstrap a 95% confidence band for each area's regression of price on scheduled net export.

    Unlike `flow_price_band`, this makes no assumptions about the residual distribution.
    """
    pairs = _flow_price_pairs(Catalog(spark, data_dir), "scheduled_exchanges", zone)
    return bootstrap_band(pairs, ["area_id"], ["start_ts"], resamples=resamples)


def robust_flow_price_fit(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Fit an outlier-robust Huber regression of price on physical net export for each area."""
    return fit_huber_lines(
        _flow_price_pairs(Catalog(spark, data_dir), "physical_flows", zone), ["area_id"]
    )


def _flow_price_pairs(catalog: Catalog, flow_dataset: str, zone: str) -> DataFrame:
    """Join non-null net export (``x``) and price (``y``) many-to-many on the interval key."""
    return join_with_duplicate_counts(
        _load_join_inputs(catalog, flow_dataset, zone), INTERVAL_KEY
    )


def _load_join_inputs(
    catalog: Catalog, flow_dataset: str, zone: str
) -> list[DataFrame]:
    def load_input(dataset: str, measure: str, alias: str) -> DataFrame:
        non_null_df = catalog.timed(dataset, [measure]).dropna(subset=measure)
        return non_null_df.select(*INTERVAL_KEY, F.col(measure).alias(alias))

    return [
        load_input(flow_dataset, "net_export", "x"),
        load_input("day_ahead_prices", zone, "y"),
    ]
