"""64-bit SimHash fingerprints (Charikar, STOC 2002) and size-bounded buckets for comparing them."""

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.llm.batches import splitmix64
from gridtide.llm.tables import materialize

BITS = 64

# Small enough for a batch to fit in the CPU cache and for its vote sums not to overflow.
_HASHES_PER_BATCH = 768
_CACHE_LINE_BYTES = 64
# With at most this many runs in a batch, the runs are long and faster to sum individually.
_RUN_COUNT_THRESHOLD = 32

# Weighted votes come from a lookup table of 2 ** 12 rows of 16, stored with an offset of _NEUTRAL.
_ROW_BITS, _ROW_VOTES, _NEUTRAL = 12, 16, 1 << 21
_UNIFORM_SAMPLES = (
    splitmix64(np.arange(_ROW_VOTES << _ROW_BITS), 1).view(np.int64) / 2.0**63
)
_WEIGHTS = np.copysign(
    np.minimum(np.abs(_UNIFORM_SAMPLES) ** -2.5, _NEUTRAL - 1), _UNIFORM_SAMPLES
).round()
_VOTES = (_NEUTRAL + _WEIGHTS).astype(np.uint32).reshape(-1, _ROW_VOTES)


def majority_simhash(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a signed long per consecutive run of hashes, with the bits set in over half the run."""

    def compute_votes(batch: np.ndarray) -> np.ndarray:
        return np.unpackbits(batch.view(np.uint8)).astype(np.uint16)

    return np.packbits(
        2 * _sum_votes(hashes, lengths, compute_votes, BITS) > lengths[:, None]
    ).view(np.int64)


def weighted_simhash(
    hashes: np.ndarray, lengths: np.ndarray, n_fingerprints: int
) -> np.ndarray:
    """Return a row of independent weighted fingerprints for each consecutive run of hashes.

    A hash votes for or against each bit with a heavy-tailed random weight (Li et al., NIPS 2013).
    Unweighted votes often end in a near tie, so changing one of ``n`` features flips a fraction of
    the bits on the order of ``1 / sqrt(n)``. With these weights the fraction is about ``1 / n``.
    """
    width = n_fingerprints * BITS
    n_draws = width // _ROW_VOTES
    multipliers = np.tile(
        splitmix64(np.arange(n_draws), 2) | 1, min(len(hashes), _HASHES_PER_BATCH)
    )
    # Reuse one vote buffer for every batch so that it stays in the CPU cache.
    vote_table, vote_buffer = np.split(
        _allocate_vote_buffer(len(_VOTES) + len(multipliers)), [len(_VOTES)]
    )
    vote_table[:] = _VOTES

    def compute_votes(batch: np.ndarray) -> np.ndarray:
        indices = batch.repeat(n_draws)
        indices *= multipliers[: len(indices)]
        indices >>= BITS - _ROW_BITS
        return vote_table.take(
            indices.view(np.int64), axis=0, out=vote_buffer[: len(indices)], mode="clip"
        )

    is_set = (
        _sum_votes(hashes, lengths, compute_votes, width) > _NEUTRAL * lengths[:, None]
    )
    return np.packbits(is_set).view(np.int64).reshape(-1, n_fingerprints)


def assign_bounded_buckets(
    df: DataFrame, split_fns: Iterable[Callable[[DataFrame], DataFrame]], max_load: int
) -> DataFrame:
    """Assign rows to buckets, repeatedly splitting any bucket whose load exceeds ``max_load``.

    Each of ``split_fns`` expands a row into one row per ``bucket`` it belongs to at the next finer
    level, with the ``load`` it adds there. The last must bound its bucket sizes by construction.
    This handles both corpus growth and skew from near-duplicates without dropping rows.
    """
    bounded_dfs = []
    for split_fn in split_fns:
        df = split_fn(df)
        bucket_loads = df.groupBy("bucket").agg(F.sum("load").alias("load"))
        oversized_buckets = materialize(
            bucket_loads.filter(F.col("load") > max_load).select("bucket")
        )
        if oversized_buckets.isEmpty():
            break
        bounded_dfs.append(df.join(oversized_buckets, "bucket", "anti"))
        df = materialize(df.join(oversized_buckets, "bucket", "semi"))
    return reduce(DataFrame.unionByName, bounded_dfs, df).drop("load")


def _allocate_vote_buffer(n_rows: int) -> np.ndarray:
    """Allocate an aligned buffer in which each row of votes fills exactly one cache line."""
    n_bytes = n_rows * _VOTES[0].nbytes
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return (
        buffer[offset : offset + n_bytes].view(_VOTES.dtype).reshape(n_rows, _ROW_VOTES)
    )


def _sum_votes(
    hashes: np.ndarray,
    lengths: np.ndarray,
    vote_fn: Callable[[np.ndarray], np.ndarray],
    width: int,
) -> np.ndarray:
    """Sum the votes in each run, where ``vote_fn`` returns ``width`` unsigned votes per hash."""
    totals = np.zeros((len(lengths), width), np.int64)
    nonempty_runs = np.flatnonzero(lengths)
    run_starts = (np.cumsum(lengths) - lengths)[nonempty_runs]
    batch_offsets = np.arange(0, len(hashes), _HASHES_PER_BATCH)
    first_runs, end_runs = run_starts.searchsorted(
        [batch_offsets + 1, batch_offsets + _HASHES_PER_BATCH]
    ).tolist()
    run_sums = np.zeros((len(nonempty_runs), width), np.int64)
    for offset, first_run, end_run in zip(batch_offsets.tolist(), first_runs, end_runs):
        batch = hashes[offset : offset + _HASHES_PER_BATCH]
        votes = vote_fn(batch).reshape(len(batch), width)
        # View the narrow counters as 64-bit words to add several at a time.
        packed, boundaries = votes.view(np.uint64), [
            0,
            *(run_starts[first_run:end_run] - offset).tolist(),
        ]
        if len(boundaries) > _RUN_COUNT_THRESHOLD:
            batch_sums = np.add.reduceat(packed, boundaries)
        else:
            batch_sums = np.array(
                [
                    np.add.reduce(packed[a:b])
                    for a, b in pairwise([*boundaries, len(batch)])
                ]
            )
        run_sums[first_run - 1 : end_run] += batch_sums.view(votes.dtype)
    totals[nonempty_runs] = run_sums
    return totals
