"""Incremental upserts of the latest readings from export files with overlapping time ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.csv_text import SEMICOLON_DIALECT
from gridtide.functions.periods import timestamp_ntz_literal
from gridtide.plans.exports.readings import readings
from gridtide.plans.exports.refine import warn_of_skipped_files
from gridtide.plans.incremental.prices import FIRST_LOAD_END
from gridtide.sources.deliveries import Delivery, read_delivery
from gridtide.sources.export_folders import RAW_FOLDER
from gridtide.sources.keyed_table import KeyedTable
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.scratch import materialize

_READING_KEY = ("area_id", "dataset", "measure", "start_ts")
_READING_SCHEMA = (
    "area_id LONG, dataset STRING, measure STRING, start_ts TIMESTAMP_NTZ, value DOUBLE, "
    "received_at TIMESTAMP_NTZ, file_id LONG, "
    "n_files LONG, min_value DOUBLE, max_value DOUBLE"
)
_FILE_SCHEMA = "file_id LONG, file_name STRING, status STRING, problem STRING"


def merge_overlapping_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: str = FIRST_LOAD_END
) -> DataFrame:
    """Merge raw exports into one table, keeping the most recently received value per reading.

    Files received before ``cut`` form the first load and the rest a second. Missing or
    unparseable cells never overwrite a value. ``was_revised`` flags conflicting values.
    """
    store = ReadingStore(OutputFolder(spark, output_dir))
    files = read_delivery(spark, data_dir, RAW_FOLDER, SEMICOLON_DIALECT)
    is_before_cutoff = F.col("received_at") < timestamp_ntz_literal(cut)
    store.merge(files.filter(is_before_cutoff))
    store.merge(files.filter(~is_before_cutoff))
    was_revised = (F.col("min_value") < F.col("max_value")).alias("was_revised")
    return store.readings.read().select(
        *_READING_KEY, "value", "file_id", "n_files", was_revised
    )


class ReadingStore:
    """Stores ``readings`` by area, dataset, measure and start time, and tracks ``merged_files``."""

    def __init__(self, out: OutputFolder):
        self.readings = KeyedTable(
            out, "readings", _READING_SCHEMA, _READING_KEY, "start_ts"
        )
        self.merged_files = KeyedTable(out, "merged_files", _FILE_SCHEMA, ["file_id"])

    def merge(self, files: Delivery) -> None:
        """Merge unprocessed files as one load, committed when ``readings`` is written."""
        load_id = self.readings.next_load()
        processed = self.merged_files.read_appended(before=load_id)
        with files.transform(
            lambda df: df.join(processed, "file_id", "anti")
        ).cached() as new_delivery:
            recorded_files = self.merged_files.upsert(load_id, new_delivery.files)
            warn_of_skipped_files(recorded_files, self.merged_files.path)
            incoming = materialize(
                _merge_summaries(_summarize_per_file(new_delivery.pieces))
            )
        existing = self.readings.lookup(incoming.select(*_READING_KEY), before=load_id)
        self.readings.upsert(load_id, _merge_summaries(incoming.unionByName(existing)))


def _summarize_per_file(parsed: DataFrame) -> DataFrame:
    """Aggregate readings per file and key, keeping the last non-null value among duplicates."""
    return (
        readings(parsed.withColumn("dataset", F.split("file_name", r"_\d", 2)[0]))
        .dropna(subset="value")
        .groupBy("file_id", "received_at", *_READING_KEY)
        .agg(
            F.max_by("value", "line_no").alias("value"),
            F.lit(1).alias("n_files"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries of disjoint sets of files. The result is independent of merge order."""
    recency = F.struct("received_at", "file_id")
    return summaries.groupBy(*_READING_KEY).agg(
        F.max_by("value", recency).alias("value"),
        F.max("received_at").alias("received_at"),
        F.max(recency)["file_id"].alias("file_id"),
        F.sum("n_files").alias("n_files"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
