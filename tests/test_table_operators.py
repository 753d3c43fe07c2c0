"""Tests for column selection, type inference, gap filling, joins, resampling and correlation."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtide.functions.movement import BASKET_ZONES
from gridtide.operators import columns
from gridtide.operators.cleaning import (
    drop_empty_rows,
    drop_incomplete_rows,
    with_inferred_types,
)
from gridtide.operators.correlation import (
    complete_case_matrix,
    correlation_matrix,
    join_correlation_matrix,
)
from gridtide.operators.joins import (
    build_join_prefilter,
    join_all,
    join_with_duplicate_counts,
    join_on_time,
)
from gridtide.operators.resampling import mean_aggregates, resample
from gridtide.plans.movement.examples import build_examples
from gridtide.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    checked_plans,
    to_pandas,
    get_physical_plan,
    table,
    values,
)


def test_column_selection_and_validation(spark):
    df = spark.sql(
        "SELECT '' AS `Start date`, 1D AS ` A [€/MWh]`, 2 AS `B.x [MWh]`, '' AS note"
    )
    assert columns.time_columns(df) == ["Start date"]
    assert columns.time_columns(df, ["note", "absent"]) == ["note"]
    assert columns.numeric_columns(df) == [" A [€/MWh]", "B.x [MWh]"]
    assert columns.columns_containing(df, "/MWh") == [" A [€/MWh]"]
    assert columns.normalize_headers(df).columns[1] == "A [/MWh]"
    with pytest.raises(columns.MissingColumnsError, match="/mwh"):
        columns.columns_containing(df, "/mwh")
    with pytest.raises(columns.MissingColumnsError, match="flows: x, y"):
        columns.require_columns(df, ["x", "note", "y"], "flows")


def test_drop_duplicate_columns_keeps_first_occurrence(spark):
    df = columns.drop_duplicate_columns(
        spark.sql("SELECT 1 AS a, 2 AS b, 3 AS A, 4 AS b")
    )
    assert df.first().asDict() == {"a": 1, "b": 2}


def test_drops_empty_and_incomplete_rows(spark):
    df = table(spark, "a INT, b INT", (1, 2), (1, None), (None, None))
    assert drop_empty_rows(df, ["a", "b"]).count() == 2
    assert drop_empty_rows(df, []).count() == 3
    assert drop_incomplete_rows(df, ["a", "b"]).count() == 1


def test_type_inference_keeps_column_with_non_numeric_value_as_string(spark):
    raw_df = table(
        spark,
        "date STRING, n STRING, w STRING",
        ("Jan 2, 2023", "1,000.5", "1"),
        ("x", "-", "n/a"),
    )
    assert [tuple(row) for row in with_inferred_types(raw_df).collect()] == [
        (datetime(2023, 1, 2), 1000.5, "1"),
        (None, None, "n/a"),
    ]


def test_join_suffixes_conflicting_columns_and_fans_out_duplicate_keys(spark):
    left_df = table(spark, "t INT, x INT", (1, 1), (1, 2), (None, 3))
    right_df = left_df.toDF("t", "X").withColumn("y", F.lit(0))
    joined_df = join_on_time(left_df, {"_b": right_df, "_c": right_df}, ["t"])
    assert joined_df.columns == ["t", "x", "X_b", "y", "X_c", "y_c"]
    assert joined_df.count() == 8


def test_off_grid_timestamps_widen_join_prefilter_only_for_their_area(spark):
    quarter_hours = [datetime(2024, 1, 1, 5, minute) for minute in (0, 15, 30, 45)]
    schema = "area LONG, t TIMESTAMP_NTZ"
    rows = [(area, t) for area in (1, 2, 3) for t in quarter_hours]
    condition = build_join_prefilter(
        table(spark, schema, rows[0], *rows[4:8], (3, None)), "area", "t"
    )
    assert (
        values(table(spark, schema, *rows, (2, None)).where(condition), "area")
        == [1] + [2] * 4
    )


def test_join_counts_duplicates_without_fan_out(spark):
    df = spark.range(300_000).selectExpr(
        "least(id, 2) AS t", "double(least(id, 2)) AS x"
    )
    input_dfs = [df, df.selectExpr("t", "x * x AS y")]
    joined_df = join_with_duplicate_counts(input_dfs, ["t"])
    assert sorted(values(joined_df, "copies")) == [1, 1, 299_998**2]
    pair = join_correlation_matrix(input_dfs, ["t"], []).where("a < b").first()
    covariance = np.cov([0, 1, 2], [0, 1, 4], fweights=[1, 1, 299_998**2])
    assert pair.n == 2 + 299_998**2
    assert pair.corr == pytest.approx(
        covariance[0, 1] / np.sqrt(covariance.diagonal().prod())
    )


def test_join_correlation_handles_duplicate_keys_without_fan_out(spark):
    def make_input_df(num_rows: int, *exprs: str):
        return spark.range(num_rows).selectExpr("int(sqrt(id % 23)) AS t", *exprs)

    input_dfs = [
        make_input_df(40, "sin(id) AS a", "if(id % 3 = 0, NULL, id) AS b"),
        make_input_df(12, "if(id > 8, NULL, 1e6 + cos(id)) AS c", "0.1 AS flat"),
        make_input_df(30, "if(id % 4 = 0, NULL, id % 23) AS d"),
    ]
    joined_pdf = to_pandas(join_all(input_dfs, ["t"])).drop(columns="t").astype(float)
    matrix = to_pandas(join_correlation_matrix(input_dfs, ["t"], [])).set_index(
        ["a", "b"]
    )
    for (a, b), actual in matrix.iterrows():
        assert actual["n"] == (joined_pdf[a] + joined_pdf[b]).count()
        expected = np.nan if "flat" in (a, b) else joined_pdf[a].corr(joined_pdf[b])
        assert actual["corr"] == pytest.approx(expected, abs=1e-8, nan_ok=True)

    skewed_dfs = [
        spark.range(200_000).selectExpr("1 AS t", f"id AS {name}") for name in "xy"
    ]
    pair = join_correlation_matrix(skewed_dfs, ["t"], []).where("a < b").first()
    assert (pair.n, pair.corr) == (200_000**2, pytest.approx(0, abs=1e-9))


def test_resampling_fills_gaps_of_any_length(spark):
    start = datetime(2023, 1, 1, 0, 10)
    end = datetime(2024, 1, 1)
    df = table(
        spark, "t TIMESTAMP_NTZ, x DOUBLE", (start, 1), (start, 3), (end, 5), (None, 9)
    )
    hourly_df = resample(df, [], "t", mean_aggregates(["x"]), ["hour"])
    assert values(hourly_df.orderBy("period"), "x") == [2] + [None] * (365 * 24 - 1) + [
        5
    ]


def test_outlier_date_range_is_partitioned_without_changing_results(spark, group_limit):
    timestamps = [datetime(2024, 1, 1, hour) for hour in range(24)] + [
        datetime(2044, 1, 1)
    ]
    df = table(spark, "t TIMESTAMP_NTZ, x DOUBLE", *zip(timestamps, range(1, 26)))
    prices_df = df.select(
        F.lit(1).alias("area_id"), "t", *map(F.col("x").alias, BASKET_ZONES)
    )
    hourly_df = resample(
        prices_df, ["area_id"], "t", mean_aggregates(BASKET_ZONES), ["hour"]
    )
    partition_sizes = values(hourly_df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) == 7305 * 24 + 1
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
    expected_pdf = to_pandas(build_examples(hourly_df))
    group_limit(20_000)
    chunked_df = build_examples(hourly_df)
    assert "_chunk" in get_physical_plan(chunked_df)
    assert_same_rows(chunked_df, expected_pdf)


def test_plan_check_detects_cross_join_in_materialized_step(spark):
    with checked_plans(), pytest.raises(
        AssertionError, match="NestedLoopJoin|CartesianProduct"
    ):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))


def test_correlation_matrix_uses_pairwise_complete_rows(spark):
    pairs = [(1, 1), (2, 5), (4, 3), (None, 9), (7, None)]
    df = (
        table(spark, "x DOUBLE, y DOUBLE", *pairs)
        .withColumn("flat", F.lit(0.1))
        .repartition(3)
    )
    matrix = {
        (r.a, r.b): (r.n, r.corr)
        for r in correlation_matrix(df, [], df.columns).collect()
    }
    assert matrix["x", "y"] == matrix["y", "x"] == (3, pytest.approx(0.327327))
    assert matrix["x", "x"] == (4, 1)
    assert matrix["x", "flat"] == (4, None)
    assert matrix["flat", "flat"] == (5, None)


def test_complete_case_matrix_ignores_all_null_column(spark):
    df = table(
        spark,
        "k INT, x DOUBLE, y DOUBLE, z DOUBLE",
        (1, 1, None, None),
        (1, None, 2, None),
    )
    matrix = complete_case_matrix(df, ["k"], ["x", "y", "z"]).collect()
    assert sorted((r.a + r.b, r.n) for r in matrix) == [
        ("xx", 0),
        ("xy", 0),
        ("yx", 0),
        ("yy", 0),
    ]
