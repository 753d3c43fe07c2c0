"""Tests that moments over a join are exact and task size stays bounded as inputs grow."""

import pytest
from pyspark.sql import functions as F

from gridtide.operators import groups, pair_moments
from gridtide.operators.correlation import join_correlation_matrix
from tests.support import to_pandas, values


def test_skewed_key_is_split_into_bounded_partitions(spark, monkeypatch):
    df = spark.range(2000).selectExpr("1 AS area", "id % 900 AS start", "sin(id) AS x")
    join_inputs = [
        df,
        df.selectExpr("area", "start", "if(x < 0.9, x * x + x, NULL) AS y"),
    ]
    partition_sizes = []
    partial_moments = pair_moments._partial_moments

    def spy_partial_moments(input_df, *args):
        partition_sizes.extend(
            values(input_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return partial_moments(input_df, *args)

    monkeypatch.setattr(groups, "_MAX_TASK_ROWS", 400)
    monkeypatch.setattr(pair_moments, "_ROWS_PER_LOT", 20)
    monkeypatch.setattr(pair_moments, "_partial_moments", spy_partial_moments)
    actual = (
        join_correlation_matrix(join_inputs, ["area", "start"], ["area"])
        .where("a < b")
        .first()
    )
    joined_pdf = to_pandas(join_inputs[0]).merge(to_pandas(join_inputs[1])).dropna()
    assert (actual.n, actual.corr) == (
        len(joined_pdf),
        pytest.approx(joined_pdf["x"].corr(joined_pdf["y"])),
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 800
