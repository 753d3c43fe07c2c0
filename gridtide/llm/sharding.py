"""Deterministic shuffling of a corpus into shards with equal row counts.

Rows get consecutive indices, and a keyed Feistel network maps each index to its position in the
shuffled corpus. The mapping is a bijection that can be computed in both directions from the row
count and seed alone, so a data loader can locate any row without a lookup table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridtide.functions.draws import DEFAULT_SEED
from gridtide.llm.batches import splitmix64
from gridtide.llm.tables import content_hash, numbered, with_row_ids

_LAYERS = range(8)


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``0 .. size - 1``.

    The network's domain is the smallest power of four that covers this range. Out-of-range values
    are permuted again until they are back in range (cycle walking; Black and Rogaway, CT-RSA 2002).
    """

    size: int
    seed: int = DEFAULT_SEED

    def places(self, indices: np.ndarray) -> np.ndarray:
        """Map row indices to their shuffled positions."""
        return self._walk(indices, _LAYERS)

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row indices."""
        return self._walk(positions, _LAYERS[::-1])

    def _walk(self, values: np.ndarray, rounds: range) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], rounds)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, rounds: range) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_index in rounds:
            round_key = xxh64_intdigest(f"shard:{self.seed}:{round_index}".encode())
            left, right = right, left ^ (splitmix64(right, round_key) & mask)
        return right << half_bits | left


def assign_shards(
    docs: DataFrame, n_shards: int, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, numbered consecutively from 0.

    A row's shuffled position is ``slot * n_shards + shard``, so shard sizes differ by at most one
    row. Rows are indexed by ``doc_id`` (nulls first), then by a hash of all columns, so the result
    is independent of input order and partitioning. Every row gets a unique position, including
    duplicates and rows without text. With fewer rows than shards, the last shards stay empty. Empty
    input gives empty output. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    docs = docs.drop("shard", "slot")
    docs_with_ids, row_id = with_row_ids(docs)
    sort_keys = docs_with_ids.select(
        "doc_id", content_hash(docs, 0).alias("content"), row_id
    )
    indexed, n_rows = numbered(sort_keys, "doc_id", "content", row_id)
    permutation = FeistelPermutation(n_rows, seed)

    @F.arrow_udf("long")
    def permute(indices: pa.Array) -> pa.Array:
        return pa.array(permutation.places(indices.to_numpy()))

    assignments = indexed.select(row_id, permute("number").alias("place")).selectExpr(
        row_id, f"int(place % {n_shards}) AS shard", f"place div {n_shards} AS slot"
    )
    return docs_with_ids.join(assignments, row_id).drop(row_id)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    A large shard is written by multiple tasks; sorting its files by name gives slot order.
    """
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(output_dir, partitionBy="shard")
