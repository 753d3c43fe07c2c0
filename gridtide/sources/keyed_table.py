"""Merge-on-read upserts on plain Parquet.

Each load writes only its changed rows to a separate folder, and is committed once Spark marks
that folder complete. The current row for a key comes from the latest load that contains it.
Write cost is therefore proportional to the changes, an interrupted load leaves either the old
or the new table version, and retries are idempotent.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtide.functions.periods import month_start
from gridtide.operators.cleaning import keep_latest
from gridtide.sources import filesystem
from gridtide.sources.outputs import OutputFolder

TOMBSTONE = "_withdrawn"

# After this many loads, the month partitions they modified are compacted into a snapshot.
SNAPSHOT_EVERY = 50

_METADATA_FILE = "_table.json"
_MONTH_PARTITION = "stored_month"
_FOLDER_PATTERN = re.compile(r"(load|snapshot)-(\d+)")


class KeyedTable:
    """A Parquet table with one row per key, updated by numbered loads from a single writer.

    Readers pass ``before`` to time travel to the version preceding that load, so a load that is
    retried after a failure reads the same state as its first attempt.

    Loads are partitioned by the month of ``time``, which lets lookups prune partitions.
    """

    def __init__(
        self,
        out: OutputFolder,
        name: str,
        schema: str,
        keys: Sequence[str],
        time: str | None = None,
    ):
        self.spark = out.spark
        self.path = out.path(name)
        self.keys = list(keys)
        self.time = time
        self._description = {"schema": schema, "keys": self.keys, "time": time}
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = StructType.fromDDL(
            f"{schema}, {TOMBSTONE} BOOLEAN, _load LONG"
        )

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str, name: str) -> KeyedTable:
        """Open an existing table in a job's output folder."""
        out = OutputFolder(spark, output_dir)
        metadata = filesystem.read_note(spark, out.path(name, _METADATA_FILE))
        if metadata is None:
            raise FileNotFoundError(f"There is no stored table at {out.path(name)}")
        return cls(out, name, **metadata)

    def next_load(self) -> int:
        """Return the last committed load number plus one, or 0 if there is none."""
        return max((load + 1 for load, _, _ in self._live_folders()), default=0)

    def upsert(self, load: int, rows: DataFrame) -> DataFrame:
        """Write ``rows``, one per changed key, and return them as read back from storage.

        A row whose optional `TOMBSTONE` column is true deletes its key.
        """
        if load == 0:
            filesystem.write_note(
                self.spark,
                filesystem.join_path(self.path, _METADATA_FILE),
                self._description,
            )
        load_folders = [
            folder for _, kind, folder in self._live_folders(load) if kind == "load"
        ]
        if len(load_folders) + 1 >= SNAPSHOT_EVERY:
            history_df = self._scan(
                self._paths(load, set().union(*map(self._months, load_folders)))
            )
            # Retain tombstones, or an emptied partition would fall back to its older snapshot.
            self._write(
                "snapshot", load - 1, keep_latest(history_df, self.keys, ["_load"])
            )
        return self._scan([self._write("load", load, rows)]).select(*self.columns)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._history(before))

    def read_appended(
        self, before: int | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Read an append-only table without a shuffle. No key may have been written twice.

        If ``within`` is given, read only the month partitions found in its `time` column.
        """
        return self._history(before, within).select(*self.columns)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows that match ``keys_df`` on all of its columns.

        The join columns must be constant across versions of a key. If they include `time`, only
        the month partitions present in ``keys_df`` are scanned.
        """
        history_df = self._history(
            before, keys_df if self.time in keys_df.columns else None
        )
        return self._current(
            history_df.join(keys_df.distinct(), keys_df.columns, "semi")
        )

    def _current(self, history_df: DataFrame) -> DataFrame:
        latest_df = keep_latest(history_df, self.keys, ["_load"])
        return latest_df.filter(~F.col(TOMBSTONE)).select(*self.columns)

    def _history(
        self, before: int | None, within: DataFrame | None = None
    ) -> DataFrame:
        if within is None or before == 0:
            return self._scan(self._paths(before))
        months = (
            within.select(month_start(F.col(self.time)).cast("string"))
            .distinct()
            .collect()
        )
        return self._scan(
            self._paths(before, {f"{_MONTH_PARTITION}={month}" for (month,) in months})
        )

    def _paths(
        self, before: int | None, partitions: set[str] | None = None
    ) -> list[str]:
        """List paths for ``partitions`` (default all) in recent loads and their latest snapshot."""
        paths, compacted = [], set()
        for _, kind, folder in self._live_folders(before):
            available = self._months(folder)
            selected = (
                available if partitions is None else available & partitions
            ) - compacted
            paths += (
                [folder]
                if selected == available
                else [filesystem.join_path(folder, name) for name in selected]
            )
            if kind == "snapshot":
                compacted |= available
        return paths

    def _months(self, folder: str) -> set[str]:
        return {
            name
            for name in filesystem.list_names(self.spark, folder)
            if name.startswith(_MONTH_PARTITION)
        }

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if folders:
            reader = self.spark.read.schema(self._stored_schema)
            return reader.option("recursiveFileLookup", True).parquet(*folders)
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in self._stored_schema
        ]
        return self.spark.range(1).select(*null_columns).limit(0)

    def _write(self, kind: str, load: int, rows: DataFrame) -> str:
        is_deleted = F.col(TOMBSTONE) if TOMBSTONE in rows.columns else F.lit(False)
        versioned_df = rows.withColumns({TOMBSTONE: is_deleted, "_load": F.lit(load)})
        output_df = versioned_df.to(self._stored_schema)
        writer = output_df.write
        if self.time:
            with_month_df = output_df.withColumn(
                _MONTH_PARTITION, month_start(F.col(self.time))
            )
            sorted_df = with_month_df.hint(
                "rebalance", _MONTH_PARTITION
            ).sortWithinPartitions(_MONTH_PARTITION, self.time)
            writer = sorted_df.write.partitionBy(_MONTH_PARTITION)
        folder = filesystem.join_path(self.path, f"{kind}-{load:09d}")
        writer.options(**filesystem.STATIC_OVERWRITE_OPTIONS).parquet(
            folder, mode="overwrite"
        )
        return folder

    def _live_folders(self, before: int | None = None) -> list[tuple[int, str, str]]:
        """List (number, kind, path) for the loads since the last snapshot, then the snapshots."""
        matches = filter(
            None,
            map(
                _FOLDER_PATTERN.fullmatch, filesystem.list_names(self.spark, self.path)
            ),
        )
        live_folders, is_compacted = [], False
        for load, kind, name in sorted(
            ((int(m[2]), m[1], m[0]) for m in matches), reverse=True
        ):
            folder = filesystem.join_path(self.path, name)
            is_candidate = (before is None or load < before) and not (
                is_compacted and kind == "load"
            )
            if is_candidate and filesystem.is_complete(self.spark, folder):
                live_folders.append((load, kind, folder))
                is_compacted = kind == "snapshot"
                if is_compacted and not self.time:
                    break
        return live_folders
