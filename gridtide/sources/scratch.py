"""Intermediate tables in the shared folder configured by ``spark.checkpoint.dir``.

They survive executor loss and give Spark reliable size statistics for deciding whether to
broadcast them.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gridtide.session import is_local
from gridtide.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_folders: list[str] = []
_scope_folders: ContextVar[list[str]] = ContextVar(
    "scratch_folders", default=_run_folders
)


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder and register it for cleanup."""
    folder = filesystem.join_path(
        _shared_folder(spark), f"gridtide-{label}-{uuid.uuid4().hex}"
    )
    _scope_folders.get().append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, truncating their lineage."""
    spark = rows.sparkSession
    folder = new_folder(spark, "table")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several writes, and unpersist them on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    created_folders: list[str] = []
    token = _scope_folders.set(created_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in created_folders:
            filesystem.remove_folder(spark, folder)


def cleanup(spark: SparkSession) -> None:
    """Delete this run's scratch folders, invalidating any DataFrames that read from them."""
    while _run_folders:
        filesystem.remove_folder(spark, _run_folders.pop())


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridtide-"))
    return sc.getCheckpointDir()
