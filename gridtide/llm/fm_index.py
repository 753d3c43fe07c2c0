"""FM-index (Ferragina and Manzini, FOCS 2000) over one shard, with vectorised phrase search.

The text is an array of small integers terminated by 0. Each 0 is a sentinel that matches nothing,
not even another 0, so no phrase can match across it.
"""

import numpy as np

from gridtide.llm.batches import concat_ranges, run_start_mask

SAMPLE_RATE = 16


class RankBitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        counts = np.bitwise_count(self._words)
        self._before = np.cumsum(counts, dtype=np.int64) - counts
        self.n_zeros = len(bits) - int(counts.sum())

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self._words[at >> 6] >> (at & 63).astype(np.uint64) & 1).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - 1
        return self._before[at >> 6] + np.bitwise_count(self._words[at >> 6] & low_mask)


class WaveletTree:
    """Wavelet matrix for symbol rank queries, with one bit vector per level.

    Levels split on the least significant bit first, so the leaves are in symbol order. A position's
    leaf index is therefore the symbol's rank plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for level in range((n_symbols - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def leaves(self, at: np.ndarray, symbols: np.ndarray | None = None) -> np.ndarray:
        """Map positions to leaf indices for ``symbols``, defaulting to those stored at ``at``."""
        for level, bits in enumerate(self._levels):
            ones = bits.rank(at)
            goes_right = bits[at] if symbols is None else symbols >> level & 1
            at = np.where(goes_right, bits.n_zeros + ones, at - ones)
        return at


class FmIndex:
    """Burrows-Wheeler transform stored in a wavelet tree, plus a sampled suffix array."""

    def __init__(
        self, symbols: np.ndarray, n_symbols: int, sample_rate: int = SAMPLE_RATE
    ):
        symbols = symbols.astype(np.min_scalar_type(n_symbols))
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        # LF-mapping cannot cross a sentinel, so also sample the position after each one.
        is_sampled = (suffix_array % sample_rate == 0) | (bwt == 0)
        self._size = len(symbols)
        self._tree = WaveletTree(bwt, n_symbols)
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's phrase index and start. Phrases are rows, right-padded with 0."""
        phrase_ids = np.arange(len(phrases))
        bounds = np.tile([[0], [self._size]], len(phrases))
        for symbols in phrases.T[::-1]:
            query_symbols = symbols[phrase_ids]
            bounds = np.where(
                query_symbols > 0, self._tree.leaves(bounds, query_symbols), bounds
            )
            has_match = bounds[0] < bounds[1]
            phrase_ids = phrase_ids[has_match]
            bounds = bounds[:, has_match]
        counts = bounds[1] - bounds[0]
        return np.repeat(phrase_ids, counts), self._locate(
            concat_ranges(bounds[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            starts[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._tree.leaves(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    starts = order = np.argsort(symbols, kind="stable")
    first_symbols = symbols[order]
    is_run_start = run_start_mask(first_symbols) | (first_symbols == 0)
    slots = np.arange(size)
    rank = np.empty(size, np.int64)
    prefix_len = 1
    while len(slots):
        rank[starts] = np.maximum.accumulate(slots * is_run_start)
        slots = slots.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        starts = order[slots]
        keys = rank[starts] * size + rank[starts + prefix_len]
        key_order = np.argsort(keys)
        order[slots] = starts = starts[key_order]
        is_run_start = run_start_mask(keys[key_order])
        prefix_len = 2 * prefix_len
    return order
