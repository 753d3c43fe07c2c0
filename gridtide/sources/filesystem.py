"""Listing, file and JSON metadata utilities for any Hadoop-compatible file system."""

import json
import re
from collections.abc import Callable
from contextlib import closing
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Writer options the library relies on regardless of cluster defaults: an overwrite replaces all
# existing partitions, and a successful write leaves the _SUCCESS marker that `is_complete` checks.
STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class FileStatus(NamedTuple):
    """File or folder metadata: qualified path, size in bytes and modification time in epoch ms."""

    path: str
    size: int
    modified: int
    is_folder: bool

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", str(path))


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same on every node."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return (
        hadoop_fs.exists(hadoop_path)
        and hadoop_fs.getFileStatus(hadoop_path).isDirectory()
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = _resolve(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in hadoop_fs.listStatus(hadoop_path)
    )


def entries(spark: SparkSession, folder: str) -> list[FileStatus]:
    """List all entries, including hidden ones, sorted by name. Raises if the folder is missing."""
    hadoop_fs, hadoop_path = _resolve(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no folder {folder}")
    return sorted(map(_to_file_status, hadoop_fs.listStatus(hadoop_path)))


def arrow_uri(spark: SparkSession, folder: str) -> str | None:
    """Return the Arrow-compatible URI of an existing folder, or None if Arrow cannot access it."""
    uri = re.sub("^s3[an]:", "s3:", qualify_path(spark, folder).removeprefix("file:"))
    try:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        return (
            uri if arrow_fs.get_file_info(root).type == fs.FileType.Directory else None
        )
    except (pa.ArrowException, OSError):
        return None


def make_lister(spark: SparkSession, root: str) -> Callable[[str], list[FileStatus]]:
    """Build an `entries` equivalent for qualified paths in ``root``, avoiding per-file JVM calls."""
    uri = arrow_uri(spark, root)
    qualified_root = qualify_path(spark, root)
    if uri is None:
        return partial(entries, spark)
    arrow_fs, base_path = fs.FileSystem.from_uri(uri)

    def to_entry(folder: str, info: fs.FileInfo) -> FileStatus:
        modified = (info.mtime_ns or 0) // 10**6
        is_folder = info.type == fs.FileType.Directory
        return FileStatus(
            join_path(folder, info.base_name), info.size or 0, modified, is_folder
        )

    def list_folder(folder: str) -> list[FileStatus]:
        infos = arrow_fs.get_file_info(
            fs.FileSelector(
                join_path(base_path, folder[len(qualified_root) :].lstrip("/"))
            )
        )
        return sorted(to_entry(folder, info) for info in infos)

    return list_folder


def get_file_status(spark: SparkSession, path: str) -> FileStatus:
    """Return the metadata of the file or folder at ``path``."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return _to_file_status(hadoop_fs.getFileStatus(hadoop_path))


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``, or 0 if it is missing."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return (
        hadoop_fs.getContentSummary(hadoop_path).getLength()
        if hadoop_fs.exists(hadoop_path)
        else 0
    )


def count_entries(spark: SparkSession, path: str) -> int:
    """Count the entries in a folder. Returns 1 for a file and 0 for a missing path."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return (
        len(hadoop_fs.listStatus(hadoop_path)) if hadoop_fs.exists(hadoop_path) else 0
    )


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a regular file, or 0 for any other path."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return (
        hadoop_fs.getFileStatus(hadoop_path).getLen()
        if hadoop_fs.isFile(hadoop_path)
        else 0
    )


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return a Parquet file's row group count, which limits its read parallelism."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    file = parquet.util.HadoopInputFile.fromPath(hadoop_path, hadoop_fs.getConf())
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        return reader.getRowGroups().size()


def write_note(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a small JSON metadata file, overwriting any existing one."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    with closing(hadoop_fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(metadata).encode())


def read_note(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON file written by `write_note`, or return None if it is missing or truncated."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return None
    with closing(hadoop_fs.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    hadoop_fs, hadoop_path = _resolve(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or folder by streaming it to a new path, within or across file systems."""
    copy_args = (*_resolve(spark, source), *_resolve(spark, target))
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def publish(spark: SparkSession, staging_path: str, target: str) -> None:
    """Rename a file staged by this run to its final path, overwriting any existing version."""
    hadoop, (hadoop_fs, hadoop_path) = spark._jvm.org.apache.hadoop.fs, _resolve(
        spark, target
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop_fs.mkdirs(hadoop_path.getParent())
    hadoop.FileUtil.rename(hadoop_fs, hadoop.Path(staging_path), hadoop_path, options)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only for scratch folders created by this run."""
    hadoop_fs, hadoop_path = _resolve(spark, folder)
    hadoop_fs.delete(hadoop_path, True)


def _to_file_status(status) -> FileStatus:
    is_folder = status.isDirectory()
    size = 0 if is_folder else status.getLen()
    return FileStatus(
        status.getPath().toString(), size, status.getModificationTime(), is_folder
    )


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
