"""Working through Arrow batches inside a task, a bounded piece at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 1 << 20


def pieces(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive ranges of texts, each of at most ``max_bytes`` plus one text."""
    lot = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // max_bytes
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(lot)).tolist(), len(texts)]
    ):
        yield slice(start, end)


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of non-null texts, without copying the whole batch at once."""
    for piece in pieces(texts, _CHUNK_BYTES):
        yield from texts[piece].cast(pa.large_binary()).to_pylist()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[dict[str, np.ndarray]]:
    """Recut numeric batches sorted by ``key`` into lots of at most ``max_rows`` plus one group."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        starts = np.flatnonzero(run_start_mask(held[key].to_numpy()))
        cuts = starts[run_start_mask(starts // max_rows)].tolist()
        for start, end in pairwise(cuts):
            yield _batch_to_numpy(held[start:end])
        held = held[max(cuts, default=0) :]
    if held:
        yield _batch_to_numpy(held)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def splitmix64(values: np.ndarray, key: int) -> np.ndarray:
    """A well-mixed unsigned 64-bit hash of each integer, by the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) * 0x9E3779B97F4A7C15 + np.uint64(key)
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def _batch_to_numpy(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy() for name in batch.schema.names}
