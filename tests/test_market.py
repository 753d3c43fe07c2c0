"""Tests for the outputs, validation and query plans of the dataset, study and market jobs."""

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from gridtide.operators.columns import MissingColumnsError
from gridtide.plans.datasets.preparation import load_dataset_catalog
from gridtide.plans.datasets.quality import UnreadableTimeError, strict_time_check
from gridtide.plans.market import stages
from gridtide.plans.movement.examples import (
    model_features,
    scale_model_features,
    scale_features_by_grain,
    build_scalers,
)
from gridtide.plans.prices.history import forward_fill_prices
from gridtide.plans.studies import correlations, flows
from gridtide.plans.studies.price_patterns import study_price_trends
from gridtide.sources.catalog import ZONES, Catalog
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.scratch import materialize
from tests import odd_market
from tests.support import assert_same_rows, get_physical_plan


def write_tables_without_columns(data_dir, dataset, *columns):
    tables = odd_market.tables()
    return odd_market.write_tables(
        data_dir, tables | {dataset: tables[dataset].drop_columns(list(columns))}
    )


@pytest.mark.parametrize(
    ("job", "dataset", "columns", "message"),
    [
        (
            stages.run_market_stages,
            "physical_flows",
            ["start_date"],
            "physical_flows: start_date",
        ),
        (
            correlations.study_zone_correlation,
            "day_ahead_prices",
            ZONES,
            "no price column",
        ),
        (
            correlations.study_feature_correlation,
            "day_ahead_prices",
            ["germany"],
            "germany",
        ),
        (flows.study_flows_price, "day_ahead_prices", ZONES, "no price column"),
        (
            flows.study_border_flows,
            "physical_flows",
            ["france_export", "france_import"],
            "france_export, france_import",
        ),
    ],
)
def test_jobs_report_missing_columns(spark, tmp_path, job, dataset, columns, message):
    with pytest.raises(MissingColumnsError, match=message):
        job(spark, write_tables_without_columns(tmp_path, dataset, *columns))


@pytest.mark.parametrize(
    "job", [strict_time_check, study_price_trends, correlations.study_consumption_price]
)
def test_strict_mode_quarantines_invalid_timestamps_then_raises(
    spark, odd_data, tmp_path, job
):
    with pytest.raises(UnreadableTimeError, match=r"\w+\.(start|end)_date holds '"):
        job(spark, odd_data, tmp_path, strict=True)
    assert "Feb 30, 2024" in set(
        pd.read_parquet(tmp_path / "unreadable_times")["raw_text"]
    )


def test_catalog_rejects_unknown_datasets_and_warns_on_empty_ones(
    spark, empty_data, tmp_path, caplog
):
    with pytest.raises(KeyError, match="Unknown dataset 'weather'"):
        load_dataset_catalog(spark, empty_data, datasets=["weather"])
    with pytest.raises(FileNotFoundError, match="operator_costs"):
        load_dataset_catalog(spark, tmp_path, datasets=["operator_costs"])
    load_dataset_catalog(spark, empty_data, tmp_path, datasets=["operator_costs"])
    assert "operator_costs" in caplog.text
    dtypes = dict(spark.read.parquet(str(tmp_path / "operator_costs")).dtypes)
    assert (dtypes["start_ts"], dtypes["countertrading"]) == ("timestamp_ntz", "double")


def test_saved_bounds_reproduce_scaled_features(spark, odd_data, tmp_path):
    scaled_df = scale_model_features(spark, odd_data, tmp_path)
    scalers = build_scalers(spark.read.parquet(str(tmp_path / "bounds")))
    assert_same_rows(
        model_features(spark, odd_data).withColumns(scale_features_by_grain(scalers)),
        scaled_df,
    )


def test_forward_fill_prunes_columns_and_parses_and_shuffles_once(spark, small_data):
    plan = get_physical_plan(forward_fill_prices(spark, small_data))
    assert re.search(
        r"FileScan parquet \[row_id\S*,area_id\S*,start_date\S*,germany#\d+\]", plan
    )
    assert plan.count("gettimestamp") == 1
    assert plan.count("Exchange") == 1


def test_latest_partially_deduplicates_before_shuffle(spark, small_data):
    plan = get_physical_plan(
        Catalog(spark, small_data).latest("day_ahead_prices", ["germany"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_stages_record_row_counts_for_duplicates_invalid_times_and_empty_input(
    spark, tmp_path
):
    prices = odd_market.tables()["day_ahead_prices"].slice(0, 4)
    # Synthetic timestamps: only the last two rows have no parseable start or end.
    times = {
        "start_date": ["2024-01-01", None, "soon", None],
        "end_date": [None, "2024-01-02", "later", None],
    }
    for name, raw_values in times.items():
        prices = prices.set_column(
            prices.column_names.index(name), name, pa.array(raw_values)
        )
    tables = {
        "day_ahead_prices": pa.concat_tables([prices] * 2),
        "actual_consumption": odd_market.tables()["actual_consumption"].slice(0, 0),
    }
    out = OutputFolder(spark, tmp_path / "out")
    layers = stages.MarketLayers(
        Catalog(spark, odd_market.write_tables(tmp_path, tables)), out
    )
    for name in tables:
        layers.refine(name)
        layers.transform(name)
    expected = {
        "refined/day_ahead_prices": (8, 4, 4),
        "transformed/day_ahead_prices": (4, 0, 4),
        "refined/actual_consumption": (0, 0, 0),
        "transformed/actual_consumption": (0, 0, 0),
    }
    for name, counts in expected.items():
        metrics = out.read_note(f"progress/{name}")
        assert (
            metrics["rows_read"],
            metrics["rows_dropped"],
            metrics["rows_written"],
        ) == counts
        assert out.load(name).count() == metrics["rows_written"]
