"""Batched, banded edit distance checks for line pairs within a single task.

An alignment with ``k`` edits stays within ``k + 1`` diagonals of the DP matrix (Ukkonen, 1985), and
each column of that band takes a few bitwise operations (Hyyrö, 2003). The bands of many pairs are
packed into one integer, separated by guard bits, so each operation updates all pairs at once.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridtide.llm.batches import run_start_mask

_BITS_PER_BATCH = 1 << 15
_EARLY_EXIT_INTERVAL = 32


def within_edit_distance(pairs: list[list[str]], limits: np.ndarray) -> np.ndarray:
    """Return whether each ``[shorter, longer]`` pair has an edit distance of at most its limit."""
    shorter_lens, longer_lens = (
        np.array([list(map(len, pair)) for pair in pairs], int).reshape(-1, 2).T
    )
    within_limit = np.zeros(len(pairs), bool)
    length_diffs = longer_lens - shorter_lens
    order = np.argsort(longer_lens)
    order = order[(length_diffs <= limits)[order]]
    # Lines in a batch are padded to the same length, so keep their lengths within a factor of two.
    is_size_boundary = run_start_mask(np.cumsum(limits[order] + 8) // _BITS_PER_BATCH)
    batch_starts = np.flatnonzero(
        is_size_boundary | run_start_mask(np.frexp(longer_lens[order])[1])
    )
    for batch in np.split(order, batch_starts)[1:]:
        within_limit[
            batch[
                _filter_pairs_within_limits(
                    [pairs[i] for i in batch], length_diffs[batch], limits[batch]
                )
            ]
        ] = True
    return within_limit


def _filter_pairs_within_limits(
    pairs: list[list[str]], length_diffs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the indices of the pairs within their edit distance limits.

    The diagonal ending in the final distance is non-decreasing, so a pair can be pruned once that
    diagonal exceeds its limit.
    """
    step = _EARLY_EXIT_INTERVAL
    width = (int(limits.max()) + 9) // 8 * 8
    n_columns = (max(len(shorter) for shorter, _ in pairs) // step + 1) * step
    # Score on the band's first diagonal, which starts this many rows above the matrix.
    top_scores = (limits - length_diffs) // 2
    # Padding both lines with the same suffix does not change their distance.
    columns = _letters([shorter.ljust(n_columns) for shorter, _ in pairs])
    rows = _letters(
        [
            (" " * n + pair[1]).ljust(n_columns + width)
            for n, pair in zip(top_scores, pairs)
        ]
    )
    bit_index, active = np.arange(width), np.arange(len(pairs))
    band_bits = _pack_bits(bit_index < width - 1)
    first_bit = _pack_bits(bit_index == 0)
    # Bit i of vp / vn marks a +1 / -1 vertical delta from cell i to i + 1 in the current column.
    initial_vn = _pack_bits(bit_index < top_scores[:, None])
    above_diagonal = _pack_bits(bit_index < (top_scores + length_diffs)[:, None])
    deltas = np.array([initial_vn ^ band_bits, initial_vn])
    for start in range(0, n_columns, step):
        windows = sliding_window_view(
            rows[active, start : start + step + width - 1], width, axis=1
        )
        column_chars = columns[active, start : start + step].T[..., None]
        matches = _pack_bits(
            np.equal(column_chars, windows.swapaxes(0, 1), order="C").reshape(step, -1)
        )
        band_mask, first_bit_mask = (
            _number(np.tile(bits, len(active))) for bits in (band_bits, first_bit)
        )
        (vp, vn), n_zero_deltas = map(_number, deltas), 0
        for eq in map(_number, matches):
            d0 = (((eq & vp) + vp) ^ vp | eq | vn) & band_mask
            hp = vn | (d0 | vp) ^ band_mask
            d0_shifted = d0 >> 1 & band_mask
            vp, vn = vp & d0 | (d0_shifted | hp) ^ band_mask, hp & d0_shifted
            n_zero_deltas += d0 & first_bit_mask
        state = b"".join(
            n.to_bytes(matches.shape[1], "little") for n in (vp, vn, n_zero_deltas)
        )
        state = np.frombuffer(state, np.uint8).reshape(3, len(active), -1)
        top_scores[active] += step - state[2, :, 0]
        n_positive, n_negative = np.bitwise_count(
            state[:2] & above_diagonal[active]
        ).sum(axis=2, dtype=int)
        within_limit = top_scores[active] + n_positive - n_negative <= limits[active]
        active, deltas = active[within_limit], state[:2, within_limit]
        if not len(active):
            break
    return active


def _letters(lines: list[str]) -> np.ndarray:
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    return code_points.astype(np.min_scalar_type(code_points.max())).reshape(
        len(lines), -1
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little")


def _number(packed: np.ndarray) -> int:
    return int.from_bytes(packed.tobytes(), "little")
