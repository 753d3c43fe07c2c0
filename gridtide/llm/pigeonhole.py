"""Hamming distance search over fingerprints, using pigeonhole blocking.

If two fingerprints differ in at most ``k`` bits, one of any ``k + 1`` disjoint blocks is equal in
both (Manku et al., WWW 2007). Fingerprints that share a block form a bucket. The same holds for the
remaining bits, so oversized buckets are split recursively on those without missing any pair.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.llm.batches import run_start_mask, rebatch_by_key
from gridtide.llm.components import build_local_forest
from gridtide.llm.simhash import BITS, assign_bounded_buckets

MAX_BUCKET_ROWS = 2048

_PAIR_COLUMNS = ("a", "a_fingerprint", "b", "b_fingerprint")
_ROWS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 20


def find_close_pairs(
    rows: DataFrame,
    max_distance: int,
    *,
    spanning: bool,
    within: str | None = None,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return the id pairs ``a < b`` whose fingerprints differ in at most ``max_distance`` bits.

    ``rows`` has an ``id`` and a ``fingerprint``. ``within`` names a column of small integers on
    which both rows must match. With ``spanning``, each bucket emits only a spanning forest of its
    pairs, which preserves connectivity and keeps the output linear for dense clusters.
    """
    bucket = f"{within or 0} AS bucket"
    unsplit = rows.selectExpr("id", "fingerprint", bucket, "fingerprint AS rest")
    splits = _iter_bucket_splits(max_distance + 1, max_bucket_rows)
    buckets = assign_bounded_buckets(unsplit, splits, max_bucket_rows).drop("rest")

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in rebatch_by_key(batches, "bucket", _ROWS_PER_BATCH):
            ids = columns["id"]
            fingerprints = columns["fingerprint"]
            pair_batches = find_close_pairs_in_buckets(
                columns["bucket"], fingerprints.view(np.uint64), max_distance
            )
            if spanning:
                pair_batches = [
                    reduce(
                        partial(_extend_spanning_forest, ids),
                        pair_batches,
                        np.empty((2, 0), np.int64),
                    )
                ]
            for pairs in pair_batches:
                ordered_pairs = np.where(np.less(*ids[pairs]), pairs, pairs[::-1])
                a, b = ordered_pairs[:, np.not_equal(*ids[pairs])]
                if len(a):
                    yield pa.record_batch(
                        [ids[a], fingerprints[a], ids[b], fingerprints[b]],
                        _PAIR_COLUMNS,
                    )

    # Spark can only use radix sort with a single sort key.
    partitioned = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        find_pairs, ", ".join(f"{name} LONG" for name in _PAIR_COLUMNS)
    ).distinct()


def find_close_pairs_in_buckets(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the close pairs within sorted buckets, in bounded batches of ``(2, n)`` row indices.

    Each row is compared with later rows at a growing gap. The largest buckets are ordered first, so
    the rows that still need comparing form a single shrinking slice.
    """
    sizes = np.diff(np.flatnonzero(run_start_mask(buckets)), append=len(buckets))
    sizes = np.repeat(sizes, sizes)
    order = np.argsort(-sizes, kind="stable")
    fingerprints = fingerprints[order]
    gaps = np.arange(1, sizes.max())
    buffer, n_buffered = [], 0
    for gap, end in enumerate(np.searchsorted(-sizes[order], -gaps).tolist(), start=1):
        distances = np.bitwise_count(fingerprints[: end - gap] ^ fingerprints[gap:end])
        matches = np.flatnonzero(distances <= max_distance)
        buffer.append([matches, matches + gap])
        n_buffered += len(matches)
        if n_buffered >= _PAIRS_PER_BATCH or gap == len(gaps):
            pairs = order[np.concatenate(buffer, axis=1)]
            yield pairs[:, np.equal(*buckets[pairs])]
            buffer, n_buffered = [], 0


def _iter_bucket_splits(
    n_blocks: int, max_bucket_rows: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield successively finer bucket splits until too few bits remain to overflow a bucket."""
    remaining_bits = BITS
    while remaining_bits >= n_blocks and 1 << remaining_bits > max_bucket_rows:
        width = min(remaining_bits // n_blocks, BITS // 2)
        yield partial(_explode_blocks, n_blocks=n_blocks, width=width)
        remaining_bits -= width


def _explode_blocks(rows: DataFrame, n_blocks: int, width: int) -> DataFrame:
    """Emit one row per block of the unused bits in ``rest``, moving it into the bucket key."""
    block_exprs = [
        f"""xxhash64(bucket, {offset}, shiftrightunsigned(rest, {offset}) & {(1 << width) - 1}L),
            shiftleft(shiftrightunsigned(shiftrightunsigned(rest, {offset}), {width}), {offset})
            | (rest & {(1 << offset) - 1}L)"""
        for offset in range(0, n_blocks * width, width)
    ]
    sub_buckets = F.expr(
        f"stack({n_blocks}, {', '.join(block_exprs)}) AS (bucket, rest)"
    )
    return rows.select("id", "fingerprint", sub_buckets, F.lit(1).alias("load"))


def _extend_spanning_forest(
    ids: np.ndarray, forest: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return a spanning forest of the ids over the combined edges of ``forest`` and ``pairs``."""
    edges = np.hstack([forest, pairs])
    return edges[:, build_local_forest(*ids[edges]).spanning]
