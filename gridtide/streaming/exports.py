"""Streaming job that refines export files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.csv_text import SEMICOLON_DIALECT
from gridtide.plans.exports.refine import (
    refined_lines,
    refinement_log,
    warn_of_skipped_files,
)
from gridtide.sources import filesystem
from gridtide.sources.export_files import (
    BROKEN,
    EXPORT_SCHEMA,
    EXPORT_TABLE,
    has_export_table,
    parse_files,
    with_location,
)
from gridtide.sources.export_folders import (
    RAW_FOLDER,
    SCAN_SCHEMA,
    scan_to_files,
    list_exports,
    read_skipped_files,
)
from gridtide.sources.keyed_table import KeyedTable
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.scratch import cached
from gridtide.streaming.runner import (
    DEFAULT_BATCHES,
    process_available_batches,
    rate_limited_reader,
    stream_table,
)

_LINE_SCHEMA = "file_id LONG, line_no LONG, position LONG, first_time TIMESTAMP_NTZ, csv_line STRING"
_LOG_SCHEMA = (
    "file_id LONG, file_name STRING, status STRING, problem STRING, lines_written LONG, "
    "lines_dropped LONG, min_time TIMESTAMP_NTZ, max_time TIMESTAMP_NTZ"
)
_QUARANTINE_SCHEMA = "file_id LONG, file_name STRING, problem STRING, text STRING"


def stream_refine_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Refine raw exports, deduplicated by file ID, and return the per-file ``log`` table.

    Lines are appended to ``refined``. Malformed files go to ``quarantine`` with their raw text.
    """
    out = OutputFolder(spark, output_dir)
    refined = KeyedTable(out, "refined", _LINE_SCHEMA, ["file_id", "line_no"])
    quarantine = KeyedTable(out, "quarantine", _QUARANTINE_SCHEMA, ["file_id"])
    log = KeyedTable(out, "log", _LOG_SCHEMA, ["file_id"])

    def refine_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            parse_files(
                batch_df.withColumn("text", F.col("content")), SEMICOLON_DIALECT
            )
        ) as parsed_df:
            lines_df = refined.upsert(batch_id, refined_lines(parsed_df))
            quarantine.upsert(batch_id, parsed_df.filter(F.col("status") == BROKEN))
            warn_of_skipped_files(
                log.upsert(batch_id, refinement_log(parsed_df, lines_df)), log.path
            )

    process_available_batches(
        _stream_raw_files(out, data_dir, batches).dropDuplicates(["file_id"]),
        log,
        refine_batch,
    )
    return log.read_appended().drop("file_name", "problem")


def _stream_raw_files(out: OutputFolder, source_dir: str, batches: int) -> DataFrame:
    """Stream raw files from the export table in ``source_dir``, or else from the folder itself."""
    spark = out.spark
    if has_export_table(spark, source_dir):
        exports_df = stream_table(out, source_dir, EXPORT_TABLE, EXPORT_SCHEMA, batches)
        return with_location(exports_df.filter(F.col("folder") == RAW_FOLDER))

    # Stage the files that Spark's file source skips in a separate table, then union both streams.
    staging_dir = out.path("landing", "unseen")
    filesystem.make_folder(spark, staging_dir)
    if (
        skipped_df := read_skipped_files(spark, list_exports(spark, source_dir))
    ) is not None:
        staged_df = spark.read.schema(SCAN_SCHEMA).parquet(staging_dir)
        new_df = skipped_df.join(staged_df, ["path", "modificationTime"], "anti")
        new_df.write.parquet(staging_dir, mode="append")
    reader = (
        rate_limited_reader(spark, source_dir, batches)
        .format("binaryFile")
        .schema(SCAN_SCHEMA)
    )
    file_stream = reader.option("recursiveFileLookup", True).load(str(source_dir))
    staged_stream = spark.readStream.schema(SCAN_SCHEMA).parquet(staging_dir)
    return scan_to_files(file_stream.unionByName(staged_stream), source_dir, RAW_FOLDER)
