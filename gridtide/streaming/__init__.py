"""Structured Streaming jobs that update their output tables as new data arrives.

Corrections can arrive many months late and must not be dropped, so no job sets a watermark. Each
micro-batch is one `KeyedTable` load, numbered by batch ID. A batch that is replayed after a
restart overwrites its own load, so no rows are lost or duplicated.

Each job processes all available input and returns its table. Rerun it with the same output
folder to process data that has arrived since the last run.
"""

from gridtide.streaming.exports import stream_refine_exports
from gridtide.streaming.load import stream_consumption_imbalance, stream_hourly_load
from gridtide.streaming.prices import (
    stream_movement_alerts,
    stream_price_features,
    stream_zone_correlation,
)
from gridtide.streaming.scoring import stream_score_movements

__all__ = [
    "stream_consumption_imbalance",
    "stream_hourly_load",
    "stream_movement_alerts",
    "stream_price_features",
    "stream_refine_exports",
    "stream_score_movements",
    "stream_zone_correlation",
]
