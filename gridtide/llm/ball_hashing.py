"""Link fingerprints within a Hamming distance using a meet-in-the-middle search.

Two fingerprints at most ``2r`` bits apart share a variant that is at most ``r`` bits from each. So
every fingerprint emits its Hamming ball of radius ``r``, and equal variants are grouped together.

A ball of radius 2 has 2,081 variants, so they are packed to reduce shuffle size. Variants are
bucketed by their low bits, and one row represents all of a fingerprint's variants in a bucket:
79 rows for 12 bits. After the shuffle, each task unpacks and sorts them to find collisions.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import constant_array
from gridtide.llm.batches import run_start_mask, rebatch_by_key
from gridtide.llm.components import EDGE_SCHEMA, build_local_forest
from gridtide.llm.simhash import BITS, assign_bounded_buckets
from gridtide.llm.tables import stored_step
from gridtide.session import shuffle_partitions

MAX_BUCKET_VARIANTS = 2_000_000

# Number of low bits shared by a bucket's variants at each level. The bucket ID is those bits
# prefixed with a sentinel 1 bit.
_WIDTHS = (0, 12, 18, 24, 32, 40, 48, 56)


@stored_step
def links_within(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_variants: int = MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values into near-duplicate clusters.

    The connected components match those of the graph of all pairs at most ``max_distance`` bits
    apart. ``max_bucket_variants`` bounds per-task memory and has no effect on the components.
    """
    radius = (max_distance + 1) // 2
    rows_per_batch = max(1, max_bucket_variants // _hamming_ball_size(BITS, radius))
    # Skip levels at which even the average bucket would exceed the size limit.
    n_fingerprints = fingerprints.count()
    widths = [
        width
        for width in _WIDTHS
        if not width or n_fingerprints >> width < rows_per_batch
    ]
    splits = [
        partial(_expand_variants, low=low, high=high, radius=radius)
        for low, high in pairwise(widths)
    ]
    # Fingerprints are so small that the scan yields few partitions; repartition before expanding.
    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    root_bucket = repartitioned.select(
        F.lit(1).cast("long").alias("bucket"), "fingerprint"
    )
    packed = assign_bounded_buckets(root_bucket, splits, max_bucket_variants)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ball_masks = np.array(_flip_masks(0, BITS, radius), np.uint64)
        for batch in rebatch_by_key(batches, "bucket", rows_per_batch):
            buckets = batch["bucket"].view(np.uint64)
            hashes = batch["fingerprint"].view(np.uint64)
            hubs, members = _colliding_pairs(
                *_unpack_variants(buckets, hashes, ball_masks), max_distance
            )
            if len(hubs):
                yield build_local_forest(
                    hubs.view(np.int64), members.view(np.int64)
                ).stars()

    return (
        packed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def _expand_variants(rows: DataFrame, low: int, high: int, radius: int) -> DataFrame:
    """Explode each row into the sub-buckets on bits [low, high) within its remaining flip budget."""

    def remaining_flips(width: int) -> Column:
        return radius - F.expr(
            f"bit_count((bucket ^ fingerprint) & {(1 << width) - 1}L)"
        )

    masks = F.array(
        *[constant_array(_flip_masks(low, high, n), "long") for n in range(radius + 1)]
    )
    ball_sizes = constant_array(
        [_hamming_ball_size(BITS - high, n) for n in range(radius + 1)], "long"
    )
    original_bits = F.col("fingerprint").bitwiseAND((1 << high) - (1 << low))
    bucket = (
        F.col("bucket")
        - (1 << low)
        + original_bits.bitwiseXOR(F.col("flip"))
        + (1 << high)
    )
    return (
        rows.withColumn("flip", F.explode(F.get(masks, remaining_flips(low))))
        .select(bucket.alias("bucket"), "fingerprint")
        .withColumn("load", F.get(ball_sizes, remaining_flips(high)))
    )


def _unpack_variants(
    buckets: np.ndarray, fingerprints: np.ndarray, ball_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows into parallel arrays of variants and their source fingerprints."""
    sentinels = np.array([1 << width for width in _WIDTHS], np.uint64)
    bucket_masks = sentinels[np.searchsorted(sentinels, buckets, side="right") - 1] - 1
    flipped = (buckets ^ fingerprints) & bucket_masks
    flips_used = np.bitwise_count(flipped)
    distances = np.bitwise_count(ball_masks)
    variants, sources = [], []
    for mask in np.unique(bucket_masks):
        for n_flips in np.unique(flips_used):
            in_group = (bucket_masks == mask) & (flips_used == n_flips)
            high_masks = ball_masks[
                (ball_masks & mask == 0) & (distances + n_flips <= distances.max())
            ]
            variants.append(
                np.bitwise_xor.outer(
                    (fingerprints ^ flipped)[in_group], high_masks
                ).ravel()
            )
            sources.append(np.repeat(fingerprints[in_group], len(high_masks)))
    return np.concatenate(variants), np.concatenate(sources)


def _colliding_pairs(
    variants: np.ndarray, sources: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (hub, member) fingerprint pairs that share a variant and are within ``max_distance``.

    A variant's hub is its smallest source fingerprint within ``max_distance // 2`` bits. A pair
    collides on several variants but is emitted for only one: the hub with the lowest differing
    bits flipped, up to ``max_distance // 2`` of them. If a smaller fingerprint is that variant's
    hub, it is within ``max_distance`` of both, so by induction the pair is still connected.
    """
    order = np.argsort(variants)
    is_run_start = run_start_mask(variants[order])
    collides = ~(is_run_start & np.append(is_run_start[1:], True))
    order = order[collides]
    is_run_start = is_run_start[collides]
    variants = variants[order]
    members = sources[order]

    hub_radius = max_distance // 2
    candidates = np.where(
        np.bitwise_count(members ^ variants) <= hub_radius, members, ~np.uint64(0)
    )
    hubs = np.minimum.reduceat(candidates, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    hub_flips = hubs ^ variants
    member_flips = members ^ variants
    hub_flips_lowest = (np.bitwise_count(hub_flips) == hub_radius) & (
        hub_flips < (member_flips & -member_flips)
    )
    is_canonical = (hubs < members) & ((member_flips == 0) | hub_flips_lowest)
    is_edge = is_canonical & (np.bitwise_count(hubs ^ members) <= max_distance)
    return hubs[is_edge], members[is_edge]


def _flip_masks(low: int, high: int, radius: int) -> list[int]:
    """Return all bitmasks with at most ``radius`` bits set, limited to positions [low, high)."""
    bits = [1 << position for position in range(low, high)]
    return [sum(subset) for n in range(radius + 1) for subset in combinations(bits, n)]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, n) for n in range(radius + 1))
