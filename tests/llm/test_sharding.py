"""Test that the permutation is bijective and shards are balanced, gap-free and deterministic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridtide.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import ALL_ROWS, as_multiset, make_documents
from tests.support import lose_shuffle_outputs


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000, 4097])
def test_permutation_is_invertible(size):
    permutation = FeistelPermutation(size)
    indices = np.arange(size)
    positions = permutation.places(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.numbers(positions), indices)


def test_large_permutation_is_uniform_and_uncorrelated_across_seeds():
    size, indices = 3 * 10**12, np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(size, seed).places(indices) for seed in (1, 2)
    )
    assert (
        np.abs(np.corrcoef([indices, positions_a, positions_b]) - np.eye(3)).max()
        < 0.03
    )
    assert np.bincount(positions_a * 10 // size) == pytest.approx([2000] * 10, rel=0.1)
    with pytest.raises(ValueError, match="can be permuted"):
        FeistelPermutation(5).places([5])


def test_row_positions_are_unique_and_independent_of_partitioning(spark):
    rows = ALL_ROWS + [ALL_ROWS[3]] * 30
    sharded_df = assign_shards(make_documents(spark, rows), 8)
    sharded_rows = sharded_df.collect()
    lose_shuffle_outputs(spark)
    assert as_multiset(sharded_df) == as_multiset(sharded_rows)
    assert as_multiset(row[:3] for row in sharded_rows) == as_multiset(rows)
    assert sorted(row.slot * 8 + row.shard for row in sharded_rows) == list(
        range(len(rows))
    )
    assert as_multiset(
        assign_shards(make_documents(spark, rows[::-1]).repartition(5), 8)
    ) == as_multiset(sharded_rows)


def test_shards_are_written_in_permutation_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), 3, seed=7), str(tmp_path / "out")
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        ids = [
            doc_id
            for file in files
            for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert (
            ids == FeistelPermutation(500, 7).numbers(np.arange(shard, 500, 3)).tolist()
        )
