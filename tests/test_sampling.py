"""Tests for train/test splits, nearest neighbours and oversampling against brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from gridtide.plans.movement.balancing import oversample_movement_classes
from gridtide.plans.movement.examples import FEATURES, stratified_split
from tests.support import assert_same_rows, run_sql_definition, to_pandas, table

KEY = ["area_id", "period"]
NEIGHBOUR_KEY = ["neighbour_area_id", "neighbour_period"]


def create_labelled_df(spark, *class_sizes):
    labels = np.repeat(range(len(class_sizes)), class_sizes)
    return table(spark, "id LONG, label INT", *enumerate(labels)).withColumn(
        "x", F.sin("id")
    )


@pytest.fixture(scope="module")
def hours(odd_data) -> pd.DataFrame:
    """Return scaled hourly examples with distances to their five nearest same-class neighbours."""
    pdf = (
        run_sql_definition(odd_data, "scale_model_features")
        .query("grain == 'hour'")
        .set_index(KEY)
    )
    features = pdf[list(FEATURES)].to_numpy()
    labels = pdf["label"].to_numpy()
    distances = np.linalg.norm(features[:, None] - features, axis=2)
    distances[(labels[:, None] != labels) | np.eye(len(pdf), dtype=bool)] = np.inf
    return pdf.assign(nearest=list(np.sort(distances)[:, :5])).sort_index()


def get_examples_by_key(examples_pdf, keys_pdf, key):
    return examples_pdf.loc[pd.MultiIndex.from_frame(keys_pdf[key])]


def test_stratified_split_holds_out_20_percent_per_grain(spark, odd_data):
    split_pdf = to_pandas(stratified_split(spark, odd_data))
    labels_pdf = run_sql_definition(odd_data, "movement_labels").drop(columns="basket")
    assert_same_rows(split_pdf[labels_pdf.columns], labels_pdf)
    for _, grain_pdf in split_pdf.groupby("grain"):
        assert grain_pdf["is_test"].sum() == -(-len(grain_pdf) // 5)
        for _, class_pdf in grain_pdf.groupby("label"):
            assert set(class_pdf["class_size"]) == {len(class_pdf)}
            assert set(class_pdf["class_test_size"]) == {class_pdf["is_test"].sum()}


def test_oversampling_interpolates_between_nearest_neighbours(spark, odd_data, hours):
    balanced_pdf = to_pandas(oversample_movement_classes(spark, odd_data))
    assert set(balanced_pdf["label"].value_counts()) == {
        hours["label"].value_counts().max()
    }
    columns = [*KEY, "label", *FEATURES]
    assert_same_rows(
        balanced_pdf.query("not is_synthetic")[columns], hours.reset_index()[columns]
    )

    synthetic_pdf = balanced_pdf.query("is_synthetic")
    base_pdf = get_examples_by_key(hours, synthetic_pdf, KEY)
    base_features = base_pdf[list(FEATURES)].to_numpy()
    deltas = (
        get_examples_by_key(hours, synthetic_pdf, NEIGHBOUR_KEY)[
            list(FEATURES)
        ].to_numpy()
        - base_features
    )
    expected = base_features + synthetic_pdf[["u"]].to_numpy() * deltas
    np.testing.assert_allclose(synthetic_pdf[list(FEATURES)], expected, atol=1e-9)
    assert (
        np.linalg.norm(deltas, axis=1) <= np.stack(base_pdf["nearest"])[:, -1] + 1e-9
    ).all()
    assert synthetic_pdf["u"].between(0, 1).all()
    assert synthetic_pdf["u"].mean() == pytest.approx(0.5, abs=0.1)
