"""Incremental price upserts that handle new, duplicate and corrected deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.movement import BASKET_ZONES
from gridtide.functions.names import double_columns_ddl
from gridtide.functions.periods import timestamp_ntz_literal
from gridtide.sources.catalog import (
    DELIVERY_ORDER,
    INTERVAL_KEY,
    ZONES,
    Catalog,
    has_start,
    type_cells,
)
from gridtide.sources.keyed_table import KeyedTable
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.quarantine import quarantine_table, start_text
from gridtide.sources.scratch import materialize

FIRST_LOAD_END = "2024-07-01"

_DELIVERY_SCHEMA = "row_id LONG, received_at TIMESTAMP_NTZ"
_HISTORY_SCHEMA = (
    "market_id LONG, area_id LONG, start_ts TIMESTAMP_NTZ, "
    "versions LONG, first_received TIMESTAMP_NTZ"
)


def upsert_price_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: str = FIRST_LOAD_END,
) -> DataFrame:
    """Load the prices received before ``cut``, then upsert all later deliveries.

    Returns the stored table with the ``outcome`` of the second load for each hour:
    'kept', 'updated' or 'inserted'.
    """
    catalog = Catalog(spark, data_dir)
    store = PriceStore(
        OutputFolder(spark, output_dir), catalog.measures("day_ahead_prices")
    )
    deliveries = catalog.cells("day_ahead_prices")
    is_before_cutoff = F.col("received_at") < timestamp_ntz_literal(cut)
    store.merge(deliveries.filter(is_before_cutoff))
    store.merge(deliveries.filter(~is_before_cutoff))
    is_new = F.col("first_received") >= timestamp_ntz_literal(cut)
    outcome = (
        F.when(is_before_cutoff, "kept").when(is_new, "inserted").otherwise("updated")
    )
    return store.prices.read().select(
        *INTERVAL_KEY,
        "row_id",
        "received_at",
        *BASKET_ZONES,
        "versions",
        outcome.alias("outcome"),
    )


class PriceStore:
    """Stores the latest delivery and version count per area and start time in ``prices``.

    Processed row IDs are tracked in ``merged_rows``, which makes merges idempotent and
    independent of order.
    """

    def __init__(self, out: OutputFolder, zones: Sequence[str] = ZONES):
        self.zones = zones
        schema = f"{_HISTORY_SCHEMA}, {_DELIVERY_SCHEMA}, {double_columns_ddl(zones)}"
        self.prices = KeyedTable(out, "prices", schema, INTERVAL_KEY, "start_ts")
        self.merged_rows = KeyedTable(
            out, "merged_rows", _DELIVERY_SCHEMA, DELIVERY_ORDER, "received_at"
        )
        self.quarantine = quarantine_table(out)

    def merge(self, deliveries: DataFrame) -> None:
        """Merge raw price rows as one load, committed when ``prices`` is written."""
        load_id = self.prices.next_load()
        typed = type_cells(deliveries, self.zones, start_text=start_text())
        processed = self.merged_rows.read_appended(before=load_id, within=deliveries)
        new_rows = materialize(typed.join(processed, list(DELIVERY_ORDER), "anti"))
        self.merged_rows.upsert(load_id, new_rows)
        self.quarantine.upsert(load_id, new_rows.filter(~has_start()))

        incoming = (
            new_rows.filter(has_start())
            .withColumns({"versions": F.lit(1), "first_received": F.col("received_at")})
            .select(*self.prices.columns)
        )
        existing = self.prices.lookup(incoming.select(*INTERVAL_KEY), before=load_id)
        latest = (
            incoming.union(existing)
            .groupBy(*INTERVAL_KEY)
            .agg(
                F.max(F.struct(*DELIVERY_ORDER, "market_id", *self.zones)).alias(
                    "winner"
                ),
                F.sum("versions").alias("versions"),
                F.min("first_received").alias("first_received"),
            )
        )
        self.prices.upsert(load_id, latest.select("*", "winner.*"))
