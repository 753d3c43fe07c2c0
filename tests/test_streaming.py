"""Tests for streaming jobs: interruption, recovery and late-arriving data."""

from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridtide.jobs import get_all_jobs
from gridtide.sources.catalog import ZONES
from gridtide.sources.keyed_table import TOMBSTONE
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.quarantine import quarantine_table
from gridtide.streaming import load, scoring
from gridtide.streaming.exports import stream_refine_exports
from gridtide.streaming.load import stream_hourly_load
from gridtide.streaming.prices import stream_movement_alerts, stream_price_features
from gridtide.streaming.runner import MAX_BATCH_BYTES
from gridtide.streaming.scoring import stream_score_movements
from tests import odd_market
from tests.support import assert_same_rows, run_sql_definition, stopped_before, values

FIRST_HOUR = datetime(2024, 6, 20)


def write_price_file(data_dir, file_number, prices_by_hour):
    """Write a Parquet input file with one row per given hour and the same price in every zone."""
    rows = [
        {
            "row_id": file_number * 100_000 + hour,
            "market_id": 1,
            "area_id": 1,
            "start_date": str(FIRST_HOUR + timedelta(hours=hour)),
            "end_date": "",
            **dict.fromkeys(ZONES, str(price)),
            "received_at": datetime(2025, 1, file_number),
        }
        for hour, price in prices_by_hour.items()
    ]
    table_dir = data_dir / "day_ahead_prices.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows), table_dir / f"delivery-{file_number}.parquet"
    )


def generate_periodic_prices(hours):
    return {hour: 50 + hour * 7 % 23 for hour in hours}


def read_scored_hours(data_dir):
    pdf = run_sql_definition(data_dir, "model_features").query(
        "grain == 'hour' and period >= '2024-07-01'"
    )
    return pdf.drop(columns="grain")


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_refine_exports", "log"),
        ("stream_hourly_load", "hours"),
        ("stream_price_features", "features"),
        ("stream_consumption_imbalance", "pairs"),
        ("stream_movement_alerts", "alerts"),
        ("stream_zone_correlation", "relations"),
    ],
)
def test_stream_resumes_after_mid_batch_failure(
    spark, odd_data, tmp_path, name, last_table
):
    job = get_all_jobs()[name]
    with stopped_before(last_table, load=1):
        job(spark, odd_data, tmp_path)
    assert_same_rows(job(spark, odd_data, tmp_path), run_sql_definition(odd_data, name))
    assert len(list((tmp_path / last_table).glob("load-*"))) == 3
    assert not spark.streams.active


def test_small_hourly_batch_writes_one_file_per_month_partition(
    spark, odd_data, tmp_path
):
    assert_same_rows(
        stream_hourly_load(spark, odd_data, tmp_path),
        run_sql_definition(odd_data, "stream_hourly_load"),
    )
    month_dirs = (tmp_path / "hours").glob("load-*/stored_month=*")
    assert {len(list(month_dir.glob("*.parquet"))) for month_dir in month_dirs} == {1}


def test_quarantine_prefilters_start_times_without_missing_invalid_rows(
    spark, tmp_path, monkeypatch
):
    # Synthetic start times. Every row is delivered twice with the same ID.
    valid = ["Feb 3, 2024 1:15 PM", "2024-02-29", " feb 3, 2024 "]
    invalid = [None, "", "Feb 29, 2023", "2024-04-31 00:00:00", "2024-02-03\n"]
    start_dates = pa.array(valid + invalid)
    consumption = odd_market.tables()["actual_consumption"].slice(0, len(start_dates))
    consumption = consumption.set_column(
        consumption.column_names.index("start_date"), "start_date", start_dates
    )
    data_dir = odd_market.write_tables(
        tmp_path, {"actual_consumption": pa.concat_tables([consumption] * 2)}
    )
    rlike_counts, type_cells = [], load.type_cells

    def spy_type_cells(raw_df, *measures, **derived):
        rlike_counts.append(
            raw_df._jdf.queryExecution().analyzed().toString().count("RLIKE")
        )
        return type_cells(raw_df, *measures, **derived)

    monkeypatch.setattr(load, "type_cells", spy_type_cells)
    hourly_df = stream_hourly_load(spark, data_dir, tmp_path / "out")
    quarantined_df = quarantine_table(
        OutputFolder(spark, tmp_path / "out")
    ).read_appended()
    assert Counter(values(quarantined_df, "start_text")) == Counter(invalid * 2)
    assert sum(values(hourly_df, "n_rows")) == 2 * len(valid)
    assert rlike_counts == [0, 1]


def test_rows_with_null_start_time_are_quarantined(spark, odd_data, tmp_path):
    stream_hourly_load(spark, odd_data, tmp_path)
    quarantined_df = quarantine_table(OutputFolder(spark, tmp_path)).read_appended()
    null_start_pdf = run_sql_definition(odd_data, "typed_actual_consumption").query(
        "start_ts.isna()"
    )
    assert sorted(values(quarantined_df, "row_id")) == sorted(null_start_pdf["row_id"])


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, odd_data, tmp_path
):
    original_conf = spark.conf.getAll
    stream_hourly_load(spark, odd_data, tmp_path, batches=1)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "hours/_checkpoint/offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_stream_ingests_new_files_from_landing_directory(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("date;x\nJan 1, 2024;1\n")
    assert values(
        stream_refine_exports(spark, landing_dir, tmp_path / "out"), "status"
    ) == ["written"]
    # Synthetic malformed file.
    (landing_dir / "b.csv").write_text("x\n1;2\n")
    log_df = stream_refine_exports(spark, landing_dir, tmp_path / "out")
    assert sorted(values(log_df, "status")) == ["broken", "written"]
    assert values(spark.read.parquet(str(tmp_path / "out/quarantine/*")), "text") == [
        "x\n1;2\n"
    ]
    (landing_dir / "empty.csv").touch()
    (landing_dir / "_c.csv").write_text("date;x\nJan 2, 2024;1\n")
    for _ in range(2):
        log_df = stream_refine_exports(spark, landing_dir, tmp_path / "out")
        assert sorted(values(log_df, "status")) == [
            "broken",
            "broken",
            "written",
            "written",
        ]


def test_corrections_update_and_retract_alerts(spark, tmp_path):
    def run_alert_stream():
        rows = stream_movement_alerts(
            spark, tmp_path / "data", tmp_path / "out"
        ).collect()
        return {row.start_ts.hour: row.label for row in rows}

    write_price_file(tmp_path / "data", 2, {0: 100, 1: 200, 2: 100, 4: 0})
    assert run_alert_stream() == {1: 1, 2: 2}
    write_price_file(tmp_path / "data", 3, {1: 101, 3: 50})
    assert run_alert_stream() == {3: 2, 4: 2}
    write_price_file(tmp_path / "data", 1, {1: 999})
    write_price_file(tmp_path / "data", 4, {2: "-"})
    assert run_alert_stream() == {4: 2}
    write_price_file(tmp_path / "data", 5, {10: 7, 11: 7, 12: 7})
    assert run_alert_stream() == {4: 2}
    written_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "out/alerts")
    )
    assert sorted(
        time.hour for time in values(written_df.filter(TOMBSTONE), "start_ts")
    ) == [1, 2, 3]


def test_micro_batches_respect_max_batch_bytes(spark, tmp_path):
    for day in range(1, 4):
        write_price_file(tmp_path / "data", day, {day: 100 * day})
    spark.conf.set(MAX_BATCH_BYTES, 100)
    try:
        stream_movement_alerts(spark, tmp_path / "data", tmp_path / "out", batches=1)
    finally:
        spark.conf.unset(MAX_BATCH_BYTES)
    assert len(list((tmp_path / "out/alerts").glob("load-*"))) == 3


def test_late_price_rewrites_only_rows_in_affected_windows(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    write_price_file(
        data_dir, 1, generate_periodic_prices([*range(1000), *range(3000, 8000)])
    )
    stream_price_features(spark, data_dir, out_dir)
    write_price_file(data_dir, 2, {-500: 1, 1500: 400, 6000: "-"})
    assert_same_rows(
        stream_price_features(spark, data_dir, out_dir),
        run_sql_definition(data_dir, "stream_price_features"),
    )
    assert (
        spark.read.parquet(str(out_dir / "features" / "load-000000001")).count()
        < 3 * 3 * 168
    )


def test_scoring_stream_limits_feature_computation_to_required_lookback(
    spark, tmp_path, monkeypatch
):
    # Scoring starts at hour 264, inside a gap that is forward-filled with the price from hour 199.
    data_dir = tmp_path / "data"
    row_counts = []
    featured_series = scoring.featured_series
    write_price_file(
        data_dir,
        1,
        generate_periodic_prices(range(400)) | dict.fromkeys(range(200, 270), "-"),
    )
    monkeypatch.setattr(
        scoring,
        "featured_series",
        lambda *args: row_counts.append(args[0].count()) or featured_series(*args),
    )
    scored_df = stream_score_movements(spark, data_dir, tmp_path / "out", rounds=1)
    assert_same_rows(scored_df.drop("prediction"), read_scored_hours(data_dir))
    assert row_counts == [400 - 199]
