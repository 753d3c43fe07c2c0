"""Find the ranges of a stored time series that a batch of late rows can affect.

Window frames are row-based, so the affected range has no fixed duration and may span months
across a gap. A small index of row counts per area and time block finds it without scanning the
series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.periods import WEEK, from_seconds, to_seconds
from gridtide.sources.keyed_table import KeyedTable
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.scratch import materialize

BLOCK_KEY = ["area_id", "block"]


def block_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its seven-day block."""
    return from_seconds(F.floor(to_seconds(timestamp) / WEEK) * WEEK)


class BlockIndex:
    """Tracks how many rows per block count toward window frames, in the ``blocks`` table."""

    def __init__(self, out: OutputFolder):
        self.table = KeyedTable(
            out, "blocks", "area_id LONG, block TIMESTAMP_NTZ, n LONG", BLOCK_KEY
        )

    def around(
        self, changes_df: DataFrame, frame_rows: int, batch_id: int
    ) -> DataFrame:
        """Return the blocks that contain a changed row or are within ``frame_rows`` rows of one.

        ``is_touched`` flags the former. Contiguous blocks form a segment, identified by
        ``stretch``. ``is_affected`` is true from a segment's first changed block onward; earlier
        blocks only provide lookback rows.

        Rows are never deleted from a series, so pre-batch counts can only overestimate the range.
        """
        changed_blocks_df = changes_df.select(
            *BLOCK_KEY, F.lit(0).alias("n"), F.lit(True).alias("is_touched")
        )
        existing_df = self.table.lookup(changes_df.select("area_id"), before=batch_id)
        asc_window = Window.partitionBy("area_id").orderBy("block")
        desc_window = Window.partitionBy("area_id").orderBy(F.desc("block"))
        segment_window = Window.partitionBy("area_id", "stretch").orderBy("block")
        start_offset = F.col("end") - F.col("n")
        end_offset = F.col("end")
        is_touched = F.col("is_touched")
        rows_since_change = start_offset - F.max(F.when(is_touched, end_offset)).over(
            asc_window
        )
        rows_until_change = (
            F.min(F.when(is_touched, start_offset)).over(desc_window) - end_offset
        )
        return materialize(
            changed_blocks_df.unionByName(
                existing_df.withColumn("is_touched", F.lit(False))
            )
            .groupBy(*BLOCK_KEY)
            .agg(F.sum("n").alias("n"), F.max("is_touched").alias("is_touched"))
            .withColumn("end", F.sum("n").over(asc_window))
            .withColumn(
                "is_needed", F.least(rows_since_change, rows_until_change) < frame_rows
            )
            .withColumn("stretch", F.count_if(~F.col("is_needed")).over(asc_window))
            .filter("is_needed")
            .select(*BLOCK_KEY, "stretch", "is_touched")
            .withColumn("is_affected", F.max(is_touched).over(segment_window))
        )

    def record(self, batch_id: int, df: DataFrame, counts: Column) -> None:
        """Upsert the number of rows matching the ``counts`` predicate in each changed block.

        ``df`` must contain every row of those blocks.
        """
        sizes_df = (
            df.filter("is_touched")
            .groupBy(*BLOCK_KEY)
            .agg(F.count_if(counts).alias("n"))
        )
        self.table.upsert(batch_id, sizes_df)
