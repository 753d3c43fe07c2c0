"""Tests for export job outputs, reports and validation errors. All file contents are synthetic."""

import random

import pandas as pd
import pytest

from gridtide.operators.columns import MissingColumnsError
from gridtide.plans.exports.inspection import (
    export_folder_status,
    required_columns_check,
)
from gridtide.plans.exports.large import refine_large_export, transform_large_export
from gridtide.plans.exports.readings import load_decimal_comma_files, load_raw_readings
from gridtide.plans.exports.series import border_flows_from_files, mean_price_by_unit
from gridtide.plans.studies.flows import study_border_flows
from gridtide.sources.catalog import Catalog
from gridtide.sources.csv_tables import read_csv
from gridtide.sources.export_files import CorruptFileError
from tests import odd_market
from tests.support import assert_same_rows, to_pandas, values

RAW_CSV = (
    "\N{BYTE ORDER MARK}Start date;End date;Wind [MW];Cost [€];Note, a.o.\r\n"
    "Jan 1, 2025;Jan 1, 2026 6:00 AM;446.00;-;ok\r\n"
    "soon;later;1;1;dropped\r\n"
    "Jan 1, 2023;Jan 1, 2024;440.00;1,000.50;-\r\n"
    "Jan 1, 2024;;410.00;3,000.50;ok\r\n"
)
CSV_HEADER = 'Start date,End date,Wind [MW],Cost [€],"Note, a.o."\n'
REFINED_CSV = CSV_HEADER + (
    '2023-01-01,2024-01-01 00:00:00,440.00,"1,000.50",-\n'
    '2024-01-01,,410.00,"3,000.50",ok\n'
    "2025-01-01,2026-01-01 06:00:00,446.00,-,ok\n"
)
TRANSFORMED_CSV = CSV_HEADER + (
    "2023-01-01,2024-01-01 00:00:00,0.8333333333333334,0.0,ok\n"
    "2024-01-01,,0.0,1.0,ok\n"
    "2025-01-01,2026-01-01 06:00:00,1.0,0.5,ok\n"
)


def write_files(path, **files):
    path.mkdir()
    for name, text in files.items():
        (path / f"{name}.csv").write_bytes(text.encode())
    return str(path)


def read_csv_parts(parts_dir):
    """Concatenate the CSV part files in a directory, keeping a single header."""
    parts = [
        path.read_text().splitlines(keepends=True)
        for path in sorted(parts_dir.glob("part-*"))
    ]
    assert len({part[0] for part in parts}) == 1
    return parts[0][0] + "".join(line for part in parts for line in part[1:])


@pytest.fixture
def raw_folder(tmp_path):
    return write_files(
        tmp_path / "in put", capacity=RAW_CSV, void="date;x\nnever;1\n", wide="a\n1;2\n"
    )


def test_folder_status_accepts_arbitrary_directory_name(spark, raw_folder):
    statuses = export_folder_status(spark, raw_folder).select(
        "status", "n_columns", "kept_lines"
    )
    assert set(map(tuple, statuses.collect())) == {
        ("ok", 5, 3),
        ("empty", 2, 0),
        ("ok", 1, 1),
    }


def test_read_csv_matches_columns_by_name_and_rejects_extra_fields(spark, tmp_path):
    files = {"a": 'x;y;X\n"2;"q";9\n3\n', "b": 'z,y\n1,"a,b"\n', "c": "x\n1,LOST\n"}
    source = write_files(tmp_path / "in", **files)
    rows = (
        read_csv(spark, [f"{source}/a.csv", f"{source}/b.csv"])
        .select("x", "y", "z")
        .collect()
    )
    assert set(map(tuple, rows)) == {
        ('"2', '"q"', None),
        ("3", None, None),
        (None, "a,b", "1"),
    }
    with pytest.raises(Exception, match="c.csv has a broken line: 1,LOST"):
        read_csv(spark, f"{source}/c.csv").collect()


def test_price_columns_are_selected_by_unit(spark, tmp_path):
    prices = "Start date;France [€/MWh];Volume [MWh];Poland [€/MWh]\nJan 1, 2024;10;5,000;20\n"
    source = write_files(
        tmp_path / "in", **{"Day-ahead_prices": prices, "capacity": RAW_CSV}
    )
    assert Catalog(spark, source).measures("day_ahead_prices") == ["france", "poland"]
    assert values(mean_price_by_unit(spark, source), "avg_price") == [15]
    with pytest.raises(MissingColumnsError, match="capacity.csv .*: /MWh"):
        mean_price_by_unit(spark, source, strict=True)


def test_flow_studies_accept_decimal_separator(spark, odd_data, tmp_path):
    source = write_files(tmp_path / "in", physical_flows=odd_market.FLOW_EXPORT)
    for study in (study_border_flows, border_flows_from_files):
        assert set(values(study(spark, source, decimal=","), "mwh")) == {
            12.5,
            1.25,
            7,
            None,
        }
        assert set(values(study(spark, source), "mwh")) == {1250, -3.5, 7, None}
    with pytest.raises(
        MissingColumnsError, match=r"physical_flows_2.csv .*France \(import\)"
    ):
        border_flows_from_files(spark, odd_data, strict=True)


def test_readings_are_partitioned_by_month_and_rejects_have_reasons(
    spark, odd_data, tmp_path
):
    first_run = to_pandas(load_raw_readings(spark, odd_data, tmp_path))
    assert_same_rows(load_raw_readings(spark, odd_data, tmp_path), first_run)
    assert (tmp_path / "readings" / "month=2023-03-01").is_dir()
    assert pd.read_parquet(tmp_path / "quarantine")[
        "reason"
    ].value_counts().to_dict() == {
        "no start": 3,
        "no header line": 2,
        "line longer than the header": 1,
        "no Start date column": 1,
        "junk cell": 1,
    }


def test_decimal_separator_is_configurable(spark, tmp_path):
    source = write_files(tmp_path / "in", a='x [MWh]\n"1,5"\n2.5\n')
    assert values(
        load_decimal_comma_files(spark, source).orderBy("line_no"), "mwh"
    ) == [1.5, None]
    decimal_point_df = load_decimal_comma_files(spark, source, decimal=".")
    assert values(decimal_point_df.orderBy("line_no"), "mwh") == [None, 2.5]


def test_strict_check_reports_files_and_missing_columns(spark, odd_data):
    with pytest.raises(
        MissingColumnsError, match=r"Actual_generation.csv \(file 2\): Total \[MWh\]"
    ):
        required_columns_check(spark, odd_data, strict=True)


def test_strict_check_writes_all_violations(spark, tmp_path):
    source = write_files(
        tmp_path / "in", **{f"Actual_generation_{n}": "x;y\n" for n in range(25)}
    )
    with pytest.raises(MissingColumnsError, match="25 file.* all are in .*lacking"):
        required_columns_check(spark, source, tmp_path, strict=True)
    assert len(pd.read_parquet(tmp_path / "lacking")) == 25


def test_large_export_uses_same_refine_and_transform_rules(
    spark, raw_folder, tmp_path, group_limit
):
    group_limit(2)
    refine_large_export(spark, f"{raw_folder}/capacity.csv", tmp_path)
    assert read_csv_parts(tmp_path / "refined_capacity.csv") == REFINED_CSV
    transform_large_export(
        spark, str(tmp_path / "refined_capacity.csv"), tmp_path, plain_headers=True
    )
    expected = TRANSFORMED_CSV.replace("€", "")
    assert read_csv_parts(tmp_path / "transformed_refined_capacity.csv") == expected
    with pytest.raises(Exception, match="Unreadable time in Start date: soon"):
        refine_large_export(spark, f"{raw_folder}/capacity.csv", strict=True)
    with pytest.raises(CorruptFileError, match="wide.csv .* longer than the header"):
        refine_large_export(spark, f"{raw_folder}/wide.csv")
