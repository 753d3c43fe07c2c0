"""A sink for text files with custom file names, which Spark's writers do not support."""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.sources import filesystem
from gridtide.sources.scratch import materialize

# The usual limit is 255 bytes, and Hadoop adds five to name the checksum file.
_MAX_NAME_BYTES = 250


def output_path(prefix: str) -> Column:
    """Build each file's ``<location>/<prefix><file_name>`` path, relative to the output folder.

    Names are sanitized to prevent path traversal. Those that are too long fall back to the file ID.
    """
    name = F.concat(F.lit(prefix), F.regexp_replace("file_name", r"[/\\\x00:]", "_"))
    fallback_name = F.concat(F.lit(prefix), "file_id", F.lit(".csv"))
    safe_name = F.when(F.octet_length(name) <= _MAX_NAME_BYTES, name).otherwise(
        fallback_name
    )
    return F.concat_ws("/", "location", safe_name)


def write_files(files_df: DataFrame, folder: str, order: str = "path") -> None:
    """Write each row's ``text`` and a trailing newline to its ``path`` under ``folder``.

    Rows with the same path are sorted by ``order``, nulls first, and streamed to their file.

    Executors write through Arrow. A file gets its final name only once it is complete, so task
    retries are idempotent. On file systems that only Hadoop supports, Spark writes staging files
    that are then renamed, with the same result.
    """
    filesystem.make_folder(files_df.sparkSession, folder)
    target_uri = filesystem.arrow_uri(files_df.sparkSession, folder)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            texts = batch["text"].cast(pa.large_binary())
            run_ends = runs.run_ends.to_pylist()
            for path, start, end in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield path, b"\n".join(texts[start:end].to_numpy(zero_copy_only=False))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(target_uri)
        for path, chunks in groupby(iter_chunks(batches), key=lambda chunk: chunk[0]):
            final_path = posixpath.join(root, path)
            temp_path = posixpath.join(
                posixpath.dirname(final_path), f".{uuid.uuid4().hex}.tmp"
            )
            arrow_fs.create_dir(posixpath.dirname(final_path))
            with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                for _, text in chunks:
                    stream.write(text + b"\n")
            arrow_fs.move(temp_path, final_path)
        yield from ()

    sorted_df = (
        files_df.repartition("path")
        .sortWithinPartitions("path", order)
        .select("path", "text")
    )
    if target_uri:
        sorted_df.mapInArrow(write_partition, "path STRING").write.format("noop").mode(
            "append"
        ).save()
    else:
        texts = F.sort_array(F.collect_list(F.struct(order, "text")))["text"]
        _write_and_rename(
            files_df.groupBy("path").agg(F.concat_ws("\n", texts).alias("text")), folder
        )


def _write_and_rename(files_df: DataFrame, folder: str) -> None:
    spark = files_df.sparkSession
    staging_dir = filesystem.join_path(folder, f"_drafts-{uuid.uuid4().hex}")
    files_df = materialize(files_df.withColumn("draft", F.md5("path")))
    try:
        files_df.select("draft", "text").write.partitionBy("draft").text(staging_dir)
        for path_hash, path in files_df.select("draft", "path").toLocalIterator():
            staged_files = filesystem.entries(
                spark, filesystem.join_path(staging_dir, f"draft={path_hash}")
            )
            filesystem.publish(
                spark, staged_files[-1].path, filesystem.join_path(folder, path)
            )
    finally:
        filesystem.remove_folder(spark, staging_dir)
