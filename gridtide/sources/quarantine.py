"""Quarantine for rows without a valid start timestamp in incremental and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.sources.catalog import DELIVERY_ORDER
from gridtide.sources.keyed_table import KeyedTable
from gridtide.sources.outputs import OutputFolder

_SCHEMA = "row_id LONG, market_id LONG, area_id LONG, received_at TIMESTAMP_NTZ, start_text STRING"


def quarantine_table(out: OutputFolder) -> KeyedTable:
    """Return the ``quarantine`` table, which accepts typed rows with a `start_text` column."""
    return KeyedTable(out, "quarantine", _SCHEMA, DELIVERY_ORDER)


def start_text() -> Column:
    """Return the unparsed start timestamp of a raw row."""
    return F.col("start_date")
