"""List and read all export files in a folder, including those Spark skips.

Spark's scan skips empty files and names that start with ``_`` or ``.``, so the folder is listed
first. Tasks read the listed files through Arrow; on file systems that only Hadoop can access,
Spark scans them and the skipped files are unioned in.

A file under ``<number>/`` uses that number as its area ID; all others default to area 1. Stage
output at ``<area_id>/<file_id>/`` inherits the ID of its source file. A folder that is named like
a CSV file is treated as one multi-part export.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.sources import filesystem, scratch
from gridtide.sources.filesystem import FileStatus
from gridtide.sources.outputs import from_records

RAW_FOLDER = "raw"
REFINED_FOLDER = "refined"
DECIMAL_COMMA_FOLDER = "decimal_comma"
SCAN_SCHEMA = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"

_SCHEME_PATTERN = "^[^/]*(?://[^/]*)?/+"
_BYTES_PER_TASK = 32 << 20
_BYTES_PER_BATCH = 4 << 20
# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 32 << 10
_STAGE_OUTPUT_PATTERN = r"^-?\d+/(-?\d+)/(?:refined|transformed)_[^/]*$"


def list_exports(spark: SparkSession, root: str) -> list[FileStatus]:
    """List exports under ``root`` recursively, skipping hidden folders, checksums and temp files."""
    list_folder = filesystem.make_lister(spark, root)

    def walk(folder: str) -> Iterator[FileStatus]:
        for entry in list_folder(folder):
            if is_csv(entry) or not (entry.is_folder or entry.name.startswith(".")):
                yield entry
            elif entry.is_folder and not is_hidden(entry):
                yield from walk(entry.path)

    return list(walk(filesystem.qualify_path(spark, root)))


def is_csv(entry: FileStatus) -> bool:
    """Return whether the entry has a ``.csv`` extension."""
    return entry.name.endswith(".csv")


def is_hidden(entry: FileStatus) -> bool:
    """Return whether Spark's readers skip the entry because of its name."""
    return entry.name.startswith(("_", ".")) or entry.name.endswith("._COPYING_")


def readable_path(spark: SparkSession, entry: FileStatus) -> str:
    """Return a path Spark can read, copying the export to scratch space if it is hidden."""
    if not is_hidden(entry):
        return entry.path
    staging_path = scratch.new_folder(spark, "export")
    filesystem.copy(spark, entry.path, staging_path)
    return staging_path


def scan_folder(
    spark: SparkSession, root: str, entries: Sequence[FileStatus]
) -> DataFrame:
    """Read one `SCAN_SCHEMA` row for each export from `list_exports`, or for each of its parts."""
    if uri := filesystem.arrow_uri(spark, root):
        return _read_listed(spark, filesystem.qualify_path(spark, root), uri, entries)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    scanned_df = reader.load(filesystem.literal(root))
    skipped_df = read_skipped_files(spark, entries)
    return scanned_df if skipped_df is None else scanned_df.unionByName(skipped_df)


def read_skipped_files(
    spark: SparkSession, entries: Sequence[FileStatus]
) -> DataFrame | None:
    """Return `SCAN_SCHEMA` rows for the files that Spark's scan skips, or None if there are none."""
    skipped = [
        entry
        for entry in entries
        if is_hidden(entry) or not (entry.size or entry.is_folder)
    ]
    if not skipped:
        return None
    staging_dir = scratch.new_folder(spark, "exports")
    filesystem.make_folder(spark, staging_dir)
    for index, entry in enumerate(skipped):
        if entry.size and is_csv(entry):
            filesystem.copy(
                spark, entry.path, filesystem.join_path(staging_dir, str(index))
            )
    file_index = F.substring_index("path", "/", -1).cast("long").alias("number")
    content_df = (
        spark.read.format("binaryFile").load(staging_dir).select(file_index, "content")
    )
    metadata_df = build_metadata_rows(spark, skipped).drop("content")
    return metadata_df.join(content_df, "number", "left").drop("number")


def build_metadata_rows(
    spark: SparkSession, entries: Sequence[FileStatus]
) -> DataFrame:
    """Build `SCAN_SCHEMA` rows with null ``content`` and each entry's list index as ``number``."""
    records = [
        entry._asdict() | {"number": index} for index, entry in enumerate(entries)
    ]
    files = from_records(
        spark, records, "number LONG, path STRING, size LONG, modified LONG"
    )
    return files.select(
        "number",
        "path",
        F.timestamp_millis("modified").alias("modificationTime"),
        F.col("size").alias("length"),
        F.lit(None).cast("binary").alias("content"),
    )


def scan_to_files(
    scanned_df: DataFrame,
    root: str,
    folder: str | None = None,
    entries: Sequence[FileStatus] = (),
) -> DataFrame:
    """Convert batch or streaming `SCAN_SCHEMA` rows to a files DataFrame.

    Unless given, the ``folder`` type is inferred: raw if the header contains a semicolon, else
    ``decimal_comma`` if the parent folder has that name, else refined. File IDs are taken from
    paths only if they are unique across ``entries``.
    """
    spark = scanned_df.sparkSession
    path = F.col("path")
    content = F.make_valid_utf8(F.col("content").cast("string"))
    inferred_folder = (
        F.when(has_raw_header(content), RAW_FOLDER)
        .when(
            F.element_at(F.split(path, "/"), -2) == DECIMAL_COMMA_FOLDER,
            DECIMAL_COMMA_FOLDER,
        )
        .otherwise(REFINED_FOLDER)
    )
    segments = relative_path_segments(spark, root, path)
    file_id = F.xxhash64(path, "modificationTime")
    if _have_distinct_ids(entries, _path_depth(spark, root)):
        inherited_id = F.regexp_extract(
            F.array_join(segments, "/"), _STAGE_OUTPUT_PATTERN, 1
        )
        file_id = F.coalesce(inherited_id.try_cast("long"), file_id)
    location = F.array_join(F.slice(segments, 1, F.size(segments) - 1), "/")
    return scanned_df.select(
        file_id.alias("file_id"),
        area_from_segments(segments).alias("area_id"),
        (F.lit(folder) if folder else inferred_folder).alias("folder"),
        F.substring_index(path, "/", -1).alias("file_name"),
        content.alias("content"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.when(F.size(segments) > 1, location).alias("location"),
    )


def has_raw_header(text: Column) -> Column:
    """Return whether the first non-empty line contains a semicolon."""
    return text.rlike(r"\A\uFEFF?[\r\n]*+.*;")


def relative_path_segments(spark: SparkSession, root: str, path: Column) -> Column:
    """Return the segments of ``path`` relative to ``root``."""
    segments = F.split(F.regexp_replace(path, _SCHEME_PATTERN, ""), "/")
    return F.slice(segments, _path_depth(spark, root) + 1, F.size(segments))


def area_from_segments(segments: Column) -> Column:
    """Extract a file's area ID from its `relative_path_segments`, defaulting to 1."""
    return F.coalesce(
        F.when(F.size(segments) > 1, segments[0].try_cast("long")), F.lit(1)
    )


def _read_listed(
    spark: SparkSession, root: str, uri: str, entries: Sequence[FileStatus]
) -> DataFrame:
    """Read `SCAN_SCHEMA` rows via Arrow without relisting, scaling the task count to total size."""
    batch_bytes = _BYTES_PER_BATCH

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)

        def read_file(path: str) -> bytes:
            with arrow_fs.open_input_file(
                f"{base_path}/{path[len(root) :].lstrip('/')}"
            ) as file:
                return file.read()

        for batch in batches:
            buffer, buffered_bytes = [], 0
            for end, file in enumerate(batch.to_pylist(), start=1):
                buffer.append(read_file(file["path"]) if file["is_read"] else None)
                buffered_bytes += file["size"]
                if buffered_bytes >= batch_bytes or end == len(batch):
                    contents = pa.array(buffer, pa.binary())
                    yield batch[end - len(buffer) : end].append_column(
                        "content", contents
                    )
                    buffer, buffered_bytes = [], 0

    def should_read(entry: FileStatus) -> bool:
        return entry.size > 0 and (is_csv(entry) or not is_hidden(entry))

    schema = "path STRING, size LONG, modified LONG, is_read BOOLEAN"
    files = from_records(
        spark, [e._asdict() | {"is_read": should_read(e)} for e in entries], schema
    )
    num_partitions = (
        sum(entry.size + _FILE_OPEN_COST_BYTES for entry in entries) // _BYTES_PER_TASK
        + 1
    )
    repartitioned_df = scratch.materialize(files).repartition(num_partitions, "path")
    return repartitioned_df.mapInArrow(
        read_batches, f"{schema}, content BINARY"
    ).selectExpr(
        "path",
        "timestamp_millis(modified) AS modificationTime",
        "size AS length",
        "content",
    )


def _path_depth(spark: SparkSession, root: str) -> int:
    return len(_split_path(filesystem.qualify_path(spark, root)))


def _split_path(path: str) -> list[str]:
    return re.findall("[^/]+", re.sub(_SCHEME_PATTERN, "", path))


def _have_distinct_ids(entries: Sequence[FileStatus], depth: int) -> bool:
    relative_paths = ("/".join(_split_path(entry.path)[depth:]) for entry in entries)
    ids = [
        int(file_id)
        for path in relative_paths
        for file_id in re.findall(_STAGE_OUTPUT_PATTERN, path)
    ]
    return 0 < len(ids) == len(set(ids))
