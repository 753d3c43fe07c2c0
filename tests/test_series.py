"""Tests for window and rank operators against pandas, with small, mixed and large groups."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridtide.functions.frames import ROWS_PER_WEEK, price_history_features
from gridtide.operators.groups import colocate_by_key, split_by_group_size
from gridtide.operators.ranks import group_medians
from gridtide.operators.rolling import rolling_moments
from gridtide.operators.series import Series
from tests.support import to_pandas, lose_shuffle_outputs, table


@pytest.fixture(params=[10_000, 100, 16], ids=["small", "mixed", "large"])
def any_group_size(request, group_limit):
    group_limit(request.param)


@pytest.fixture(scope="module")
def readings() -> pd.DataFrame:
    """Return data skewed to key 0, with half its times tied and a null run longer than a chunk."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"id": range(700), "key": [0] * 600 + [1] * 70 + [2] * 30})
    pdf["time"] = pdf["id"].where(~pdf["id"].between(200, 500), 200)
    pdf["x"] = rng.normal(50, 20, 700).round()
    pdf.loc[
        (rng.random(700) < 0.1) | pdf["id"].between(90, 160) | (pdf["key"] == 2), "x"
    ] = None
    return pdf


def create_readings_df(spark, readings):
    records = (
        readings.sample(frac=1, random_state=0).astype(object).replace({np.nan: None})
    )
    return table(
        spark,
        "id LONG, key LONG, time LONG, x DOUBLE",
        *records.itertuples(index=False),
    )


def assert_columns_close(actual, **expected):
    actual = to_pandas(actual).sort_values("id")
    for name, column in expected.items():
        np.testing.assert_allclose(actual[name], column, atol=1e-6, err_msg=name)


@pytest.mark.parametrize("keys", [["key"], []])
def test_windows_match_pandas(spark, any_group_size, readings, keys):
    x = F.col("x")
    actual = (
        Series.of(create_readings_df(spark, readings), keys, ["time", "id"])
        .numbered("position")
        .carried("known", x)
        .summed("so_far", x)
        .framed(ROWS_PER_WEEK, lambda window: price_history_features(x, window))
        .rows()
    )
    series = readings.groupby(keys or (lambda _: 0))["x"]
    assert_columns_close(
        actual,
        position=series.cumcount(),
        known=series.ffill(),
        so_far=series.expanding().sum(),
        mean_24=series.rolling(24, min_periods=1).mean(),
        mean_168=series.rolling(168, min_periods=1).mean(),
        volatility_24=series.rolling(24, min_periods=1).std(),
        lag_24=series.shift(24),
    )


def test_rolling_moments_match_pandas(spark, any_group_size, readings):
    non_null_pdf = readings.dropna()
    series = Series.of(create_readings_df(spark, non_null_pdf), ["key"], ["time", "id"])
    lagged_pdf = non_null_pdf.groupby("key")[["x", "time"]].shift()
    windows = lagged_pdf.groupby(non_null_pdf["key"]).rolling(72, min_periods=1)
    assert_columns_close(
        rolling_moments(series, ["x", "time"], 72, skip=1),
        n=windows["x"].count(),
        mean_x=windows["x"].mean(),
        cov_x_x=windows["x"].var(ddof=0),
        cov_x_time=windows.cov(ddof=0)["x"].xs("time", level=-1),
    )


def test_rolling_variance_of_constant_is_exactly_zero(spark):
    df = spark.range(200).withColumn("x", F.lit(0.1))
    moments_df = rolling_moments(Series.of(df, [], ["id"]), ["x"], ROWS_PER_WEEK)
    assert set(to_pandas(moments_df)["cov_x_x"]) == {0.0}


def test_medians_are_exact(spark, any_group_size, readings):
    medians_df = group_medians(
        create_readings_df(spark, readings),
        ["key"],
        ["x", "time"],
        [F.min("id").alias("id")],
    )
    expected = readings.groupby("key").median()
    assert_columns_close(
        medians_df, median_x=expected["x"], median_time=expected["time"]
    )


def test_split_by_group_size_isolates_oversized_groups(spark, group_limit, readings):
    group_limit(100)
    small_df, large_df = split_by_group_size(
        create_readings_df(spark, readings), ["key"]
    )
    assert set(to_pandas(small_df)["key"]) == {1, 2}
    assert set(to_pandas(large_df)["key"]) == {0}


def test_large_series_recomputes_identically_after_shuffle_output_loss(
    spark, group_limit
):
    group_limit(100)
    series = Series.of(spark.range(5000).repartition(7), [], [F.desc("id")])
    df = series.numbered("position").summed("so_far", F.lit(1)).rows()
    before = sorted(df.collect())
    lose_shuffle_outputs(spark)
    assert (
        sorted(df.collect()) == before == [(n, 4999 - n, 5000 - n) for n in range(5000)]
    )


def test_colocate_limits_partitions_per_key_until_advisory_size_is_exceeded(spark):
    def count_partitions_per_key(advisory_size):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 64)
        session.conf.set(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_size
        )
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        df = session.range(3_000_000, numPartitions=32)
        df = df.selectExpr("least(id % 100, 50) AS key", "id")
        colocated_df = colocate_by_key(df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        return to_pandas(colocated_df).groupby("key")["task"].nunique().to_dict()

    counts_64m = count_partitions_per_key("64m")
    counts_200k = count_partitions_per_key("200k")
    assert all(8 <= count <= 16 for count in counts_64m.values())
    # Key 50 has half the rows.
    assert counts_200k[50] >= 2 * counts_64m[50]


def test_hot_key_window_partitions_stay_within_limit(spark, group_limit):
    group_limit(1000)
    df = spark.range(30_000).withColumns({"key": F.lit(7), "time": F.lit(0)})

    def count_partition_rows(window):
        return {"size": F.count("*").over(window.rowsBetween(-(2**63), 2**63))}

    sizes_df = (
        Series.of(df, ["key"], ["time", "id"])
        .framed(ROWS_PER_WEEK, count_partition_rows)
        .rows()
    )
    n_rows, max_partition_size = sizes_df.agg(F.count("*"), F.max("size")).first()
    assert n_rows == 30_000
    assert max_partition_size <= 1000
