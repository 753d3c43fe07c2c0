"""Tests for upserts, scratch storage and the incremental jobs built on them."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from gridtide.plans.incremental.daily_load import DailyLoadStore, refresh_daily_load
from gridtide.plans.incremental.exports import ReadingStore, merge_overlapping_exports
from gridtide.plans.incremental.prices import PriceStore, upsert_price_corrections
from gridtide.sources import keyed_table, scratch
from gridtide.sources.catalog import Catalog
from gridtide.sources.keyed_table import TOMBSTONE, KeyedTable
from gridtide.sources.outputs import OutputFolder
from tests import odd_market
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    to_pandas,
    stopped_before,
    table,
    values,
)

SCHEMA = "key INT, day DATE, value STRING"
DAY = date(2024, 1, 1)


def collect_as_dict(df):
    return {row.key: row.value for row in df.collect()}


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(OutputFolder(spark, tmp_path), "table", SCHEMA, ["key"], "day")


def test_upsert_updates_and_deletes_existing_rows(spark, stored):
    assert collect_as_dict(stored.read()) == {}
    stored.upsert(
        0,
        table(spark, SCHEMA, (1, DAY, "a"), (2, DAY, "b"), (3, date(2025, 1, 1), "c")),
    )
    changes_df = table(
        spark,
        f"{SCHEMA}, {TOMBSTONE} BOOLEAN",
        (1, DAY, None, False),
        (2, DAY, "", True),
    )
    stored.upsert(1, changes_df)
    assert collect_as_dict(stored.read()) == {1: None, 3: "c"}
    reopened = KeyedTable.open(spark, Path(stored.path).parent, "table")
    assert collect_as_dict(reopened.read()) == {1: None, 3: "c"}
    assert collect_as_dict(stored.read(before=1)) == {1: "a", 2: "b", 3: "c"}
    assert collect_as_dict(stored.lookup(table(spark, "day DATE", DAY, DAY))) == {
        1: None
    }


def test_lookup_prunes_month_partitions(spark, stored):
    stored.upsert(
        0, table(spark, SCHEMA, *[(n, date(2024, n, 9), "a") for n in range(1, 13)])
    )
    matched_df = stored.lookup(
        table(spark, "day DATE", date(2024, 2, 9), date(2024, 10, 9))
    )
    months = {Path(path).parent.name[-10:] for path in matched_df.inputFiles()}
    assert (set(collect_as_dict(matched_df)), months) == (
        {2, 10},
        {"2024-02-01", "2024-10-01"},
    )


def test_read_ignores_uncommitted_load(spark, stored, tmp_path):
    stored.upsert(0, table(spark, SCHEMA, (1, DAY, "a")))
    # Simulate partial output from an interrupted write.
    partial_dir = tmp_path / "table" / "load-000000001"
    partial_dir.mkdir()
    (partial_dir / "part-0.parquet").write_text("cut short")
    assert collect_as_dict(stored.read()) == {1: "a"}
    stored.upsert(stored.next_load(), table(spark, SCHEMA, (1, DAY, "b")))
    assert (collect_as_dict(stored.read()), stored.next_load()) == ({1: "b"}, 2)


def test_snapshots_limit_directories_scanned_on_read(spark, stored, monkeypatch):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 3)
    for load_id in range(8):
        stored.upsert(load_id, table(spark, SCHEMA, (load_id % 5, DAY, str(load_id))))
    assert collect_as_dict(stored.read()) == {0: "5", 1: "6", 2: "7", 3: "3", 4: "4"}
    assert len({Path(path).parent for path in stored.read().inputFiles()}) <= 3


def test_snapshot_rewrites_only_changed_partitions(spark, stored, monkeypatch):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
    stored.upsert(0, table(spark, SCHEMA, (1, DAY, "a"), (2, date(2023, 5, 5), "old")))
    stored.upsert(
        1, table(spark, f"{SCHEMA}, {TOMBSTONE} BOOLEAN", (1, DAY, None, True))
    )
    stored.upsert(2, table(spark, SCHEMA, (3, date(2025, 1, 1), "new")))
    assert collect_as_dict(stored.read()) == {2: "old", 3: "new"}
    assert len(list(Path(stored.path).glob("snapshot-*1/stored_month=*"))) == 1


def test_metadata_can_be_overwritten_and_truncated_json_reads_as_none(spark, tmp_path):
    out = OutputFolder(spark, tmp_path)
    out.write_note("progress", {"rows": 1})
    out.write_note("progress", {"rows": 22})
    assert out.read_note("progress") == {"rows": 22}
    # Simulate partial output from an interrupted write.
    (tmp_path / "partial.json").write_text('{"rows": 2')
    assert out.read_note("partial") is None


def test_scratch_cleanup_preserves_tables_outside_its_scope(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.short_lived(spark):
        temp_file_uri = scratch.materialize(spark.range(3)).inputFiles()[0]
    assert not Path(urlparse(temp_file_uri).path).exists()
    assert retained_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.new_folder(cluster_session, "table")


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (upsert_price_corrections, "prices"),
        (merge_overlapping_exports, "readings"),
        (refresh_daily_load, "days"),
    ],
)
def test_interrupted_load_resumes_idempotently(
    spark, odd_data, tmp_path, job, last_table
):
    with stopped_before(last_table, load=1):
        job(spark, odd_data, tmp_path)
    for _ in range(2):
        assert_same_rows(
            job(spark, odd_data, tmp_path), run_sql_definition(odd_data, job.__name__)
        )


def test_price_merge_is_independent_of_batch_order_and_overlap(
    spark, odd_data, tmp_path
):
    raw_df = Catalog(spark, odd_data).raw("day_ahead_prices")
    full_store, incremental_store = (
        PriceStore(OutputFolder(spark, tmp_path / name)) for name in "ab"
    )
    full_store.merge(raw_df)
    incremental_store.merge(raw_df.where("row_id > 900"))
    incremental_store.merge(raw_df.where("row_id < 1500"))
    assert_same_rows(incremental_store.prices.read(), full_store.prices.read())
    null_start_pdf = run_sql_definition(odd_data, "typed_day_ahead_prices").query(
        "start_ts.isna()"
    )
    assert sorted(
        values(incremental_store.quarantine.read_appended(), "row_id")
    ) == sorted(null_start_pdf["row_id"])


def test_merged_files_are_recorded_once_with_their_status(spark, odd_data, tmp_path):
    for _ in range(2):
        merge_overlapping_exports(spark, odd_data, tmp_path)
    actual = to_pandas(
        ReadingStore(OutputFolder(spark, tmp_path)).merged_files.read_appended()
    )
    expected = run_sql_definition(odd_data, "export_grids").query("folder == 'raw'")
    assert_same_rows(actual[["file_id", "status"]], expected[["file_id", "status"]])


def test_daily_load_refreshes_incrementally_and_rewrites_only_affected_days(
    spark, odd_data, tmp_path
):
    consumption = odd_market.tables()["actual_consumption"]
    initial_dir = odd_market.write_tables(
        tmp_path / "early",
        {"actual_consumption": consumption.filter(pc.field("row_id") < 900)},
    )
    refresh_daily_load(spark, initial_dir, tmp_path)
    expected = run_sql_definition(odd_data, "refresh_daily_load")
    assert_same_rows(refresh_daily_load(spark, odd_data, tmp_path), expected)

    next_load_id = DailyLoadStore(OutputFolder(spark, tmp_path)).days.next_load()
    late_row = {"row_id": 10**6, "area_id": 1, "start_date": "2024-06-21 00:07:00"}
    updated = pa.Table.from_pylist(
        [*consumption.to_pylist(), consumption.to_pylist()[0] | late_row]
    )
    updated_dir = odd_market.write_tables(
        tmp_path / "later", {"actual_consumption": updated}
    )
    expected = run_sql_definition(updated_dir, "refresh_daily_load")
    assert_same_rows(refresh_daily_load(spark, updated_dir, tmp_path), expected)
    new_load_dirs = sorted((tmp_path / "days").glob("load-*"))[next_load_id:]
    assert [
        spark.read.parquet(str(load_dir)).count() for load_dir in new_load_dirs
    ] == [1]
