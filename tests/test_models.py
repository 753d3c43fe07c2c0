"""Tests for trained models: holdout accuracy, persistence and restarts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gridtide.definitions import has_definition, inline_dependencies
from gridtide.jobs import get_all_jobs
from gridtide.models import small_trees
from gridtide.operators.columns import MissingColumnsError
from gridtide.plans.movement.examples import hourly_examples
from gridtide.plans.prices.forecast import (
    PriceModel,
    forecast_day_ahead_prices,
    price_examples,
)
from gridtide.sources.catalog import Catalog
from gridtide.sources.outputs import OutputFolder
from tests import odd_market
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    to_pandas,
    run_sql,
    run_selected_concurrently,
    table,
    values,
)

KEY = ["area_id", "period"]
JOBS_WITHOUT_SQL_DEFINITION = {
    name: job
    for name, job in get_all_jobs().items()
    if not has_definition(name) and not name.endswith("_large_export")
}


@pytest.fixture(scope="module")
def hours(medium_data) -> pd.DataFrame:
    pdf = (
        run_sql_definition(medium_data, "model_features")
        .query("grain == 'hour'")
        .sort_values(KEY)
    )
    return pdf.assign(target=pdf.groupby("area_id")["label"].shift(-1))


def accuracy(pdf, label_col="label", prediction_col="prediction"):
    return (pdf[label_col] == pdf[prediction_col]).mean()


@pytest.fixture(scope="module")
def runs_on_nothing(request, spark, empty_data):
    return run_selected_concurrently(
        request,
        lambda name: to_pandas(JOBS_WITHOUT_SQL_DEFINITION[name](spark, empty_data)),
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL_DEFINITION)
def test_jobs_succeed_with_null_metrics_on_empty_input(runs_on_nothing, name):
    result = runs_on_nothing[name].result()
    assert (
        result.select_dtypes("float")
        .drop(columns="rate", errors="ignore")
        .isna()
        .all(axis=None)
    )


def test_small_trees_learn_feature_interaction_with_arbitrary_labels():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = np.where(features[:, 0] > 0.3, 7, np.where(features[:, 1] > -0.5, 2, 4))
    model = small_trees.fit(
        features[:2000], labels[:2000], np.ones(2000), depth=3, rate=0.3, rounds=20
    )
    assert (
        small_trees.predict(**model, features=features[2000:]) == labels[2000:]
    ).mean() > 0.98


def test_price_forecast_beats_naive_baseline_and_matches_after_reload(
    spark, medium_data, tmp_path
):
    forecast_pdf = to_pandas(forecast_day_ahead_prices(spark, medium_data, tmp_path))
    query = """
        SELECT area_id, today.start_ts, today.germany AS price, before.germany AS naive,
            today.start_ts::DATE > quantile_disc(today.start_ts::DATE, 0.8) OVER () AS is_test
        FROM latest_day_ahead_prices AS today
        JOIN latest_forecast_consumption USING (area_id, start_ts)
        JOIN latest_day_ahead_prices AS before USING (area_id)
        WHERE before.start_ts = today.start_ts - INTERVAL 1 DAY
            AND price + naive + grid_load + residual_load IS NOT NULL"""
    expected = run_sql(medium_data, inline_dependencies(query))
    assert_same_rows(forecast_pdf.drop(columns="prediction"), expected)
    assert (forecast_pdf["prediction"].notna() == forecast_pdf["is_test"]).all()
    test_pdf = forecast_pdf.query("is_test")
    overall_metrics = (
        pd.read_parquet(tmp_path / "metrics").query("area_id.isna()").iloc[0]
    )
    assert overall_metrics["prediction_mae"] == pytest.approx(
        test_pdf.eval("abs(prediction - price)").mean()
    )
    assert overall_metrics["prediction_mae"] < 0.6 * overall_metrics["naive_mae"]

    model = PriceModel.load(OutputFolder(spark, tmp_path))
    rescored_pdf = to_pandas(model.predict(price_examples(Catalog(spark, medium_data))))
    assert_same_rows(
        test_pdf.drop(columns="prediction").merge(rescored_pdf)[test_pdf.columns],
        test_pdf,
    )


def test_price_features_do_not_leak_same_day_or_future_prices(
    spark, odd_data, tmp_path
):
    tables = odd_market.tables()
    typed_pdf = run_sql_definition(odd_data, "typed_day_ahead_prices")
    future_ids = set(typed_pdf.query("start_ts >= '2024-07-01'")["row_id"])
    prices = [
        row
        for row in tables["day_ahead_prices"].to_pylist()
        if row["row_id"] not in future_ids
    ]
    truncated_dir = odd_market.write_tables(
        tmp_path, tables | {"day_ahead_prices": pa.Table.from_pylist(prices)}
    )
    truncated_pdf, full_pdf = (
        to_pandas(
            price_examples(Catalog(spark, data_dir))
            .drop("price")
            .where("period = '2024-07-01'")
        )
        for data_dir in (truncated_dir, odd_data)
    )
    assert len(truncated_pdf) > 10
    assert_same_rows(truncated_pdf, full_pdf)


def test_small_trees_do_not_repeat_split_searches(monkeypatch):
    features = np.arange(200.0)[:, None]
    calls = []
    best_splits = small_trees._best_splits
    labels = (features[:, 0] >= 80).astype(int)
    monkeypatch.setattr(
        small_trees, "_best_splits", lambda *args: calls.append(1) or best_splits(*args)
    )
    model = small_trees.fit(
        features, labels, np.ones(200), depth=5, rate=0.1, rounds=10
    )
    assert (small_trees.predict(**model, features=features) == labels).all()
    assert len(calls) == 2 * 10


def test_hourly_examples_avoid_redundant_windows_and_gap_detection(
    spark, odd_data, capsys
):
    examples_df = hourly_examples(Catalog(spark, odd_data))
    examples_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("avg(basket") == 1 and "collect_set" not in plan
    expected = (
        run_sql_definition(odd_data, "model_features")
        .query("grain == 'hour'")
        .drop(columns="grain")
    )
    assert_same_rows(examples_df, expected)
