"""Tests for resampling to a regular time grid under each shuffle strategy."""

import pytest
from pyspark.sql import functions as F

from gridtide.functions.periods import HOUR, from_seconds, to_seconds
from gridtide.operators import resampling
from gridtide.operators.resampling import mean_aggregates, resample
from tests.support import table


@pytest.mark.parametrize("gather", [False, True])
def test_resample_emits_each_hour_once_before_and_after_epoch(spark, gather):
    hours = [-4100, -4096, -65, -64, -1, *range(64), 127, 128, 4095, 13_000]
    readings = [(1, hour, price) for hour in hours for price in (1.0, 2.0)] + [
        (2, 63, 5.0)
    ]
    df = table(spark, "area INT, hour LONG, price DOUBLE", *readings)
    timestamped_df = df.withColumn("start", from_seconds(F.col("hour") * HOUR + 900))
    hourly_df = resample(
        timestamped_df,
        ["area"],
        "start",
        mean_aggregates(["price"]),
        ["hour"],
        gather=gather,
    )
    assert hourly_df.columns == ["area", "grain", "period", "price"]
    actual = hourly_df.select(
        "area", to_seconds(F.col("period")) / HOUR, "price"
    ).collect()
    expected = [
        (1, hour, 1.5 if hour in hours else None) for hour in range(-4100, 13_001)
    ]
    assert sorted(map(tuple, actual)) == [*expected, (2, 63, 5.0)]


def test_single_grain_returns_same_rows_without_materializing_grain_column(
    spark, monkeypatch
):
    start = from_seconds(F.col("id") * F.col("id") * 50 * HOUR).alias("start")
    df = spark.range(8).select(
        F.expr("id % 2 AS area"), F.expr("id / 4 AS `a.price`"), start
    )
    args = (df, ["area"], "start", mean_aggregates(["a.price"]))
    materialized_cols = []
    expected = resample(*args).filter("grain = 'week'")
    monkeypatch.setattr(
        resampling,
        "materialize",
        lambda input_df: materialized_cols.extend(input_df.columns) or input_df,
    )
    weekly_df = resample(*args, ["week"], store_holes=True)
    assert weekly_df.dtypes == expected.dtypes
    assert (
        weekly_df.sort("area", "period").collect()
        == expected.sort("area", "period").collect()
    )
    assert "period" in materialized_cols and "grain" not in materialized_cols
