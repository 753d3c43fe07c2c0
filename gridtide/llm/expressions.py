"""Text and array column expressions whose cost scales linearly with input length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 256


def text() -> Column:
    """Return the ``text`` column as a string, with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def extract_matches(value: Column, pattern: str) -> Column:
    """Extract all leftmost non-overlapping matches of ``pattern``."""
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def count_matches(value: Column, pattern: str) -> Column:
    """Count the matches that `extract_matches` would return."""
    return F.regexp_count(value, F.lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``body`` to the result.

    Otherwise, an expression referenced inside a higher-order function is recomputed per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative ints, depending on ``combine``.

    Appending to an array copies it, so blocks are scanned separately and then combined with the
    totals of the preceding blocks.
    """

    def scan(array: Column) -> Column:
        return F.aggregate(
            array,
            F.array(F.lit(0)),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )

    def scan_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts,
            lambda start: F.slice(
                scan(F.slice(array, start, _SCAN_BLOCK_SIZE)), 2, _SCAN_BLOCK_SIZE
            ),
        )

    def apply_block_offsets(blocks: Column) -> Column:
        offsets = scan(
            F.transform(blocks, lambda block: F.try_element_at(block, F.lit(-1)))
        )
        shifted = F.zip_with(
            blocks,
            F.slice(offsets, 1, F.size(blocks)),
            lambda block, offset: F.transform(
                block, lambda value: combine(offset, value)
            ),
        )
        return F.flatten(shifted)

    return let(let(values, scan_blocks), apply_block_offsets)


def word_ngrams(words: Column, width: int) -> Column:
    """Return all space-joined n-grams of ``width`` words; shorter input yields a single n-gram."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, width), " ")
    )


def between(
    starts: Column,
    ends: Column,
    size: Column,
    slice_fn: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``slice_fn(start, length)`` to each gap that the ranges leave in ``[0, size)``.

    Ranges must be sorted, disjoint, 0-based and end-exclusive. ``start`` is 1-based, as in Spark's
    ``slice``.
    """
    return F.zip_with(
        F.array_prepend(ends, 0),
        F.array_append(starts, size),
        lambda gap_start, gap_end: slice_fn(gap_start + 1, gap_end - gap_start),
    )
