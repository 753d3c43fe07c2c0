"""Incremental daily load aggregates that handle late-arriving and corrected 15-minute readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.periods import timestamp_ntz_literal
from gridtide.sources.catalog import (
    INTERVAL_KEY,
    Catalog,
    has_start,
    keep_latest_delivery,
    type_cells,
)
from gridtide.sources.keyed_table import KeyedTable
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.quarantine import quarantine_table, start_text
from gridtide.sources.scratch import materialize

_DAY_KEY = ("area_id", "day")
_APPLIED_SCHEMA = "row_id LONG, received_at TIMESTAMP_NTZ"
_READING_SCHEMA = (
    "area_id LONG, start_ts TIMESTAMP_NTZ, day DATE, grid_load DOUBLE, "
    "received_at TIMESTAMP_NTZ, row_id LONG"
)
_DAY_SCHEMA = (
    "area_id LONG, day DATE, n_starts LONG, n_values LONG, mean_load DOUBLE, peak_load DOUBLE, "
    "last_received TIMESTAMP_NTZ"
)


def refresh_daily_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh each area's daily mean and peak load, with one batch per delivery year.

    Each completed year is checkpointed under ``loads/`` with its row count. If the count has
    changed, only new rows are applied and only the affected days are recomputed.
    """
    out = OutputFolder(spark, output_dir)
    store = DailyLoadStore(out)
    catalog = Catalog(spark, data_dir)
    received_at = F.col("received_at")
    yearly_counts = (
        catalog.raw("actual_consumption").groupBy(F.year(received_at)).count()
    )
    for year, n_rows in sorted(yearly_counts.collect()):
        if out.read_note(f"loads/{year}") != {"rows": n_rows}:
            # Filter on a range rather than year() to allow predicate pushdown.
            start = timestamp_ntz_literal(f"{year:04d}-01-01")
            in_year = (received_at >= start) & (
                received_at < start + F.expr("INTERVAL 1 YEAR")
            )
            store.apply(catalog.cells("actual_consumption").filter(in_year))
            out.write_note(f"loads/{year}", {"rows": n_rows})
    return store.days.read()


class DailyLoadStore:
    """Stores daily aggregates in ``days`` and the latest ``readings`` used to recompute them.

    ``applied`` tracks the rows that have already been processed.
    """

    def __init__(self, out: OutputFolder):
        self.days = KeyedTable(out, "days", _DAY_SCHEMA, _DAY_KEY, "day")
        self.readings = KeyedTable(
            out, "readings", _READING_SCHEMA, INTERVAL_KEY, "day"
        )
        self.applied = KeyedTable(
            out, "applied", _APPLIED_SCHEMA, ["row_id"], "received_at"
        )
        self.quarantine = quarantine_table(out)

    def apply(self, deliveries: DataFrame) -> None:
        """Apply unprocessed raw rows as one load, committed when ``days`` is written."""
        load_id = self.days.next_load()
        processed = self.applied.read_appended(before=load_id, within=deliveries)
        new_rows = deliveries.join(processed, "row_id", "anti")
        typed = materialize(
            type_cells(new_rows, ["grid_load"], start_text=start_text())
        )
        self.applied.upsert(load_id, typed)
        self.quarantine.upsert(load_id, typed.filter(~has_start()))

        incoming = typed.filter(has_start()).withColumn(
            "day", F.col("start_ts").cast("date")
        )
        existing = self.readings.lookup(incoming.select(*_DAY_KEY), before=load_id)
        latest = keep_latest_delivery(
            incoming.select(*existing.columns).union(existing)
        )
        affected_days = self.readings.upsert(load_id, latest).groupBy(*_DAY_KEY)
        self.days.upsert(
            load_id,
            affected_days.agg(
                F.count("*").alias("n_starts"),
                F.count("grid_load").alias("n_values"),
                F.avg("grid_load").alias("mean_load"),
                F.max("grid_load").alias("peak_load"),
                F.max("received_at").alias("last_received"),
            ),
        )
