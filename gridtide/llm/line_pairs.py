"""Candidate pair generation for fuzzy line matching, blocking on shared substrings.

Short lines are matched exactly: after ``k`` edits, one of ``k + 1`` segments is intact and near its
original offset (Li et al., VLDB 2011). That takes ``O(k ** 3)`` probes per line, so longer lines
are blocked on seeds instead, the character n-grams with the smallest hashes. They become candidates
if the SimHashes of their shorter, overlapping n-grams are close, which can miss lines with typos in
most words.

Two kinds of close pairs grow quadratically with the corpus, so neither is emitted as rows.
Unrelated lines that share a frequent seed are pruned in the task, with no false negatives, by
parity sketches of one bit per character. Lines that share a long passage are nearly all close: they
are emitted as members of a dense cluster, which `gridtide.llm.line_crowds` compares by the same
criteria.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.llm.batches import (
    iter_text_bytes,
    pieces,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from gridtide.llm.edit_bands import within_edit_distance
from gridtide.llm.simhash import BITS, weighted_simhash
from gridtide.llm.tables import materialize, stored_step
from gridtide.session import shuffle_partitions
from gridtide.sources.outputs import from_records

# Minimum length of a pair's longer line -> (seed width, SimHash feature width, maximum Hamming
# distance out of 256 bits). Widths grow because longer lines share longer substrings by chance.
LENGTH_BANDS = {
    40: (8, 3, 88),
    80: (10, 3, 80),
    160: (11, 4, 88),
    320: (12, 4, 80),
    640: (13, 5, 80),
}
N_SEEDS = 24

_FINGERPRINT_COLUMNS = [f"print_{n}" for n in range(4)]
SIGNATURE_SCHEMA = ", ".join(
    [*(f"{name} LONG" for name in _FINGERPRINT_COLUMNS), "seeds BINARY, outline BINARY"]
)

_RANK_BITS = 44
_BYTES_PER_BATCH = 1 << 16
_COUNT_FILTER_NGRAM_SIZE = 4
_NGRAM_HASH_MULTIPLIER = 0x100000001B3
# A line's seed records are several times larger than the line. A band is shuffled in multiple
# passes if its records exceed both this total size and this size per character of the whole input.
_SMALL_SHUFFLE_BYTES = 1 << 28
_SEED_BYTES_PER_LETTER = 1.75
_N_PASSES = 3
# Seeds are hashed into buckets of about this size. Spark's overhead is per row, so each batch packs
# its seed records into one binary value per bucket before the shuffle.
_BYTES_PER_BUCKET = 1 << 22
_MIN_BUCKETS_PER_PARTITION = 4
_SEED_DTYPE = np.dtype([("seed", "<i8"), ("at", "<i4")])
_LINE_DTYPE = np.dtype(
    [
        ("length", "<i4"),
        *((name, "<i8") for name in ("id", "group", *_FINGERPRINT_COLUMNS)),
    ]
)
_RECORD_DTYPE = np.dtype(_SEED_DTYPE.descr + _LINE_DTYPE.descr)
# A group with more lines than this for one seed is handled separately to skip in-group comparisons.
_DENSE_CLUSTER_SIZE = 256
# SimHashes rarely fall this many bits below the threshold by chance, so such lines are related.
_RELATED_BITS = 16
# A seed's lines form a dense cluster if there are more than _MANY_LINES and the average line is
# related to more than both _RELATED_LINES and _RELATED_SHARE of them.
_MANY_LINES = 64
_RELATED_LINES = 8
_RELATED_SHARE = 1 / 256
_PAIRS_PER_BATCH = 1 << 11


class Candidates(NamedTuple):
    """Candidates to verify, as explicit ``pairs`` or as members of dense clusters (``crowds``).

    ``pairs`` has the ids ``a`` and ``b`` and may contain duplicates. ``crowds`` has the band's
    ``start``, the cluster id within that band (``crowd``), a member's ``id`` and a ``seed`` that
    put it in the cluster.
    """

    pairs: DataFrame
    crowds: DataFrame


def find_candidate_pairs(lines: DataFrame, min_similarity: float) -> Candidates:
    """Find candidate pairs and dense clusters across all `LENGTH_BANDS`.

    ``lines`` has an ``id``, a ``group``, a ``wording`` and its ``length``. Lines in the same group
    are not paired. Bands are materialized one at a time to limit peak shuffle size.
    """
    ends = [*list(LENGTH_BANDS)[1:], math.inf]
    band_filters = [
        _in_band(start, end, min_similarity) for start, end in zip(LENGTH_BANDS, ends)
    ]
    seed_bytes = N_SEEDS * (_RECORD_DTYPE.itemsize + F.ceil(F.col("length") / 8))
    totals = lines.agg(
        F.sum("length"),
        *(F.sum(F.when(in_band, seed_bytes)) for in_band in band_filters),
    )
    n_chars, *band_bytes = totals.first()
    candidates = lines.selectExpr(
        "id AS a", "id AS b", "0 AS start", "0L AS seed"
    ).filter(F.lit(False))
    for start, in_band, n_bytes in zip(LENGTH_BANDS, band_filters, band_bytes):
        if n_bytes:
            fits_one_pass = n_bytes <= max(
                _SMALL_SHUFFLE_BYTES, _SEED_BYTES_PER_LETTER * n_chars
            )
            n_turns = 1 if fits_one_pass else _N_PASSES
            band_pairs = _find_band_pairs(
                lines.filter(in_band), start, n_bytes, n_turns, min_similarity
            )
            candidates = candidates.union(band_pairs)
    clusters = candidates.filter("seed IS NOT NULL").withColumnsRenamed(
        {"a": "crowd", "b": "id"}
    )
    return Candidates(candidates.filter("seed IS NULL").select("a", "b"), clusters)


def with_line_signatures(lines: pa.RecordBatch, start: int) -> pa.RecordBatch:
    """Add the `SIGNATURE_SCHEMA` columns for each ``wording``, using the band at ``start``."""
    seed_width, feature_width, _ = LENGTH_BANDS[start]
    fingerprints, seeds, sketches = [], [], []
    for chunk in pieces(lines["wording"], _BYTES_PER_BATCH):
        texts = lines["wording"][chunk].to_pylist()
        fingerprints.append(
            weighted_simhash(
                *ngram_hashes(texts, feature_width), len(_FINGERPRINT_COLUMNS)
            )
        )
        seed_lists = line_seeds(texts, seed_width)
        records = np.rec.fromarrays(seed_lists.values.flatten(), _SEED_DTYPE)
        seeds.append(_as_binary(records, seed_lists.offsets.to_numpy()))
        sketches.append(parity_sketches(texts))
    signature_columns = [
        *np.vstack(fingerprints).T,
        pa.concat_arrays(seeds),
        pa.concat_arrays(sketches),
    ]
    names = [*lines.schema.names, *_FINGERPRINT_COLUMNS, "seeds", "outline"]
    return pa.record_batch([*lines.columns, *signature_columns], names)


def parity_sketches(lines: list[str]) -> pa.Array:
    """Return the parity bit of each code point, packed into whole bytes per line.

    The edits that turn one line into another do the same for their sketches, so the edit distance
    of the sketches is a lower bound. Sketches of unrelated lines still differ by about 30%.
    """
    padded = [line + " " * (-len(line) % 8) for line in lines]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *map(len, padded)]) // 8
    return _as_binary(np.packbits(np.bitwise_count(code_points) & 1), bounds)


def ngram_hashes(lines: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-character n-gram at every offset, and the count per line."""
    lengths = np.array([len(line) for line in lines])
    return _leading_ngram_hashes(lines, width, lengths, lengths), lengths


def line_seeds(lines: list[str], width: int) -> pa.ListArray:
    """Return each line's `N_SEEDS` smallest distinct n-gram hashes and their offsets."""
    lengths = np.array([len(line) for line in lines])
    # The n-grams that run past the end are too short to tell lines apart.
    ngram_counts = np.maximum(lengths - width + 1, 1)
    hashes = _leading_ngram_hashes(lines, width, lengths, ngram_counts)
    # Sort only hashes below a limit. Lift the limit for lines left with too few distinct hashes.
    limits = (np.minimum(2 * N_SEEDS / ngram_counts, 1) * (1 << _RANK_BITS)).astype(
        np.uint64
    )
    indices, counts = _bottom_k_ranks(hashes >> BITS - _RANK_BITS, ngram_counts, limits)
    if (needs_retry := (counts < N_SEEDS) & (limits < 1 << _RANK_BITS)).any():
        limits[needs_retry] = 1 << _RANK_BITS
        indices, counts = _bottom_k_ranks(
            hashes >> BITS - _RANK_BITS, ngram_counts, limits
        )
    offsets = (
        indices - np.repeat(np.cumsum(ngram_counts) - ngram_counts, counts)
    ).astype(np.int32)
    seeds = pa.StructArray.from_arrays(
        [hashes[indices].view(np.int64), offsets], ["seed", "at"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), seeds
    )


def passes_ngram_count_filter(shorter: str, longer: str, max_edits: int) -> bool:
    """Return False only if the edit distance exceeds ``max_edits``.

    Relies on each edit changing at most ``n`` n-grams.
    """
    hashes, _ = ngram_hashes([shorter, longer], _COUNT_FILTER_NGRAM_SIZE)
    keys = (hashes >> 2).view(np.int64)
    shorter_keys = np.sort(keys[: len(shorter)] + np.arange(len(shorter)))
    longer_keys = np.sort(keys[len(shorter) :] + np.arange(len(longer)))
    length_diff = len(longer) - len(shorter)
    slack = (max_edits - length_diff) // 2
    nearest = shorter_keys.take(
        shorter_keys.searchsorted(longer_keys - length_diff - slack), mode="clip"
    )
    return (
        np.count_nonzero(nearest > longer_keys + slack)
        <= _COUNT_FILTER_NGRAM_SIZE * max_edits
    )


def segment_probes(min_similarity: float) -> Iterator[dict[str, int]]:
    """Yield each offset ``at`` where a line of ``length`` may contain a ``longer`` line's segment.

    At least one intact segment has no more edits on either side than it has segments on that side.
    """
    for longer in range(1, min(LENGTH_BANDS)):
        max_edits = math.floor(longer - round(min_similarity * longer, 9))
        for segment_index in range(max_edits + 1):
            start, end = (
                longer * n // (max_edits + 1)
                for n in (segment_index, segment_index + 1)
            )
            segment = {"longer": longer, "start": start, "width": end - start}
            for length_diff in range(max_edits + 1):
                for offset in range(
                    max(start - segment_index, 0), start + segment_index + 1
                ):
                    if abs(offset - start + length_diff) <= max_edits - segment_index:
                        yield segment | {"length": longer - length_diff, "at": offset}


def find_close_pairs_by_seed(
    columns: dict[str, np.ndarray], max_distance: int, min_similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cross-group row pairs with the same ``seed`` and close SimHashes, longer line first.

    Rows must be sorted by ``seed`` and its offset ``at``. Length differences on either side of the
    seed cost insertions or deletions, so each row is compared only with nearby rows.
    """
    seed = columns["seed"]
    group = columns["group"]
    ids = columns["id"]
    offset = columns["at"].astype(np.int64)
    length = columns["length"].astype(np.int64)
    fingerprints = np.array([columns[name] for name in _FINGERPRINT_COLUMNS]).view(
        np.uint64
    )
    max_edits = _max_edits(length, min_similarity)
    run_starts = np.flatnonzero(run_start_mask(seed))
    sizes = np.diff(run_starts, append=len(seed))

    def is_close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.add.reduce(np.bitwise_count(left ^ right), dtype=np.uint16)
            <= max_distance
        )

    def order_and_filter(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        in_order = np.where(
            length[a] == length[b], ids[a] < ids[b], length[a] > length[b]
        )
        a, b = np.where(in_order, a, b), np.where(in_order, b, a)
        indels = _min_indels(offset[a] - offset[b], length[a] - length[b])
        is_valid = (
            (indels <= max_edits[a]) & (seed[a] == seed[b]) & (group[a] != group[b])
        )
        return a[is_valid], b[is_valid]

    is_pending = np.ones(len(seed), bool)
    for run_start, size in zip(
        run_starts[sizes > _DENSE_CLUSTER_SIZE], sizes[sizes > _DENSE_CLUSTER_SIZE]
    ):
        seed_rows = np.arange(run_start, run_start + size)
        group_ids, counts = np.unique(group[seed_rows], return_counts=True)
        for group_id in group_ids[counts > _DENSE_CLUSTER_SIZE]:
            group_rows = seed_rows[group[seed_rows] == group_id]
            is_pending[group_rows], group_fingerprints = (
                False,
                fingerprints[:, group_rows],
            )
            for row in seed_rows[is_pending[seed_rows]]:
                neighbours = group_rows[
                    is_close(group_fingerprints, fingerprints[:, [row]])
                ]
                yield order_and_filter(neighbours, np.full(len(neighbours), row))

    rows = np.flatnonzero(is_pending)
    sort_key = (np.repeat(np.arange(len(run_starts)) << 33, sizes) + offset)[rows]
    slack = np.repeat(np.maximum.reduceat(max_edits, run_starts), sizes)[rows]
    indices = np.arange(len(rows))
    lookahead = sort_key.searchsorted(sort_key + slack, "right") - 1 - indices
    max_gap = np.zeros(len(run_starts), np.int64)
    np.maximum.at(max_gap, sort_key >> 33, lookahead)
    max_gap, gap = max_gap[sort_key >> 33], 1
    # Compare the array with itself shifted by a growing gap, dropping seeds as they finish.
    while len(rows := rows[max_gap >= gap]):
        max_gap, active = max_gap[max_gap >= gap], fingerprints.take(rows, axis=1)
        gaps = range(gap, min(gap + min(gap // 4, 32), max_gap.max()) + 1)
        matches = [
            np.flatnonzero(is_close(active[:, :-n], active[:, n:])) for n in gaps
        ]
        left_indices = np.concatenate(matches)
        yield order_and_filter(
            rows[left_indices],
            rows[left_indices + np.repeat(gaps, list(map(len, matches)))],
        )
        gap = gaps.stop


def find_dense_clusters_by_seed(
    columns: dict[str, np.ndarray], max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the rows in dense clusters, and the cluster id of each such row.

    Takes the same rows as `find_close_pairs_by_seed`. Each line is compared with one line of the
    same seed, sampled by hash. Sampling only affects where pairs are compared, not which ones. The
    cluster id is that of the shortest related line, which has the most seeds from the shared
    passage, so the clusters of those seeds merge.
    """
    ids = columns["id"]
    radius = max_distance - _RELATED_BITS
    run_starts = np.flatnonzero(run_start_mask(columns["seed"]))
    sizes = np.diff(run_starts, append=len(ids))
    run_ids = np.repeat(np.arange(len(run_starts)), sizes)
    rows = np.flatnonzero(np.repeat(sizes > _MANY_LINES, sizes))
    draws = splitmix64(ids[rows], 0).view(np.int64)
    sampled_rows = run_starts[run_ids[rows]] + draws % sizes[run_ids[rows]]
    is_cross_group = columns["group"][rows] != columns["group"][sampled_rows]
    rows = rows[
        is_cross_group & (_hamming_distance(columns, rows, sampled_rows) <= radius)
    ]
    n_related = np.bincount(run_ids[rows], minlength=len(sizes))
    in_cluster = np.repeat(
        n_related > np.maximum(_RELATED_LINES, _RELATED_SHARE * sizes), sizes
    )
    members = np.flatnonzero(in_cluster)

    def find_shortest(rows: np.ndarray) -> np.ndarray:
        rows = rows[np.lexsort((ids[rows], columns["length"][rows], run_ids[rows]))]
        return rows[run_ids[rows].searchsorted(run_ids[members])]

    return (
        in_cluster,
        ids[
            find_shortest(
                members[
                    _hamming_distance(columns, members, find_shortest(rows)) <= radius
                ]
            )
        ],
    )


def find_sketch_filtered_pairs(
    columns: dict[str, np.ndarray], start: int, min_similarity: float
) -> Iterator[np.ndarray]:
    """Run `find_close_pairs_by_seed` for the band at ``start`` and prune by parity sketch."""
    max_distance = LENGTH_BANDS[start][2]
    length = columns["length"]

    def unpack_sketches(rows: np.ndarray) -> list[str]:
        packed = b"".join(columns["outline"].take(rows).dictionary_decode().to_pylist())
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).tobytes().decode()
        offsets = 8 * _sketch_offsets(length[rows])
        return [
            bits[offset : offset + n]
            for offset, n in zip(offsets.tolist(), length[rows].tolist())
        ]

    def filter_pairs(pairs: np.ndarray) -> np.ndarray:
        pairs = pairs[:, length[pairs[0]] >= start]
        is_candidate = (
            _hamming_distance(columns, *pairs) <= max_distance - _RELATED_BITS
        )
        longer, shorter = pairs[:, ~is_candidate]
        sketch_pairs = list(zip(unpack_sketches(shorter), unpack_sketches(longer)))
        is_candidate[~is_candidate] = within_edit_distance(
            sketch_pairs, _max_edits(length[longer], min_similarity)
        )
        return pairs[:, is_candidate]

    buffer, n_buffered = [], 0
    for pairs in find_close_pairs_by_seed(columns, max_distance, min_similarity):
        buffer.append(pairs)
        n_buffered += len(pairs[0])
        if n_buffered >= _PAIRS_PER_BATCH:
            yield filter_pairs(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield filter_pairs(np.hstack(buffer))


def find_close_pairs_between(
    lines: pa.Table,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    start: int,
    min_similarity: float,
) -> np.ndarray:
    """Return the distinct `find_close_pairs_by_seed` pairs between two row sets, closest first.

    The rows are `with_line_signatures` output for one dense cluster, and the two sets must be equal
    or disjoint. A pair is kept only if its smallest matching seed is in ``crowd_seeds``, so no
    other cluster duplicates it.
    """
    columns = {name: lines[name].to_numpy() for name in _LINE_DTYPE.names}
    length = columns["length"].astype(np.int64)
    a = left_rows[:, None]
    b = right_rows
    distances = _hamming_distance(columns, a, b)
    is_close = (distances <= LENGTH_BANDS[start][2]) & (
        columns["group"][a] != columns["group"][b]
    )
    i, j = np.nonzero(
        np.triu(is_close) if np.array_equal(left_rows, right_rows) else is_close
    )
    pairs = np.array([left_rows[i], right_rows[j]])[
        :, distances[i, j].argsort(kind="stable")
    ]
    longer = length[pairs].max(axis=0)
    length_diff = np.subtract(*length[pairs])
    max_edits = _max_edits(longer, min_similarity)

    seeds_per_line = [
        np.frombuffer(packed, _SEED_DTYPE) for packed in lines["seeds"].to_pylist()
    ]
    seeds = np.array(
        [records.take(np.arange(N_SEEDS), mode="wrap") for records in seeds_per_line]
    )
    seed = seeds["seed"].copy()
    offset = seeds["at"].astype(np.int64)
    is_cluster_seed = np.isin(seed, pc.list_flatten(lines["crowd_seeds"]).to_numpy())
    eligible = np.flatnonzero((longer >= start) & (np.abs(length_diff) <= max_edits))
    is_candidate = np.zeros(len(length_diff), bool)
    for chunk in np.split(
        eligible, range(_PAIRS_PER_BATCH, len(eligible), _PAIRS_PER_BATCH)
    ):
        a, b = pairs[:, chunk]
        is_shared = seed[a][:, :, None] == seed[b][:, None]
        pair, slot_a, slot_b = np.unravel_index(
            np.flatnonzero(is_shared), is_shared.shape
        )
        indels = _min_indels(
            offset[a[pair], slot_a] - offset[b[pair], slot_b], length_diff[chunk[pair]]
        )
        aligned = np.flatnonzero(indels <= max_edits[chunk[pair]])
        first_match = aligned[run_start_mask(pair[aligned])]
        is_candidate[chunk[pair[first_match]]] = is_cluster_seed[
            a[pair[first_match]], slot_a[first_match]
        ]
    return pairs[:, is_candidate]


def pack_seed_records(
    batches: Iterator[pa.RecordBatch],
    pass_id: int,
    n_buckets: int,
    n_turns: int = _N_PASSES,
) -> Iterator[pa.RecordBatch]:
    """Pack this pass's seed records into one binary ``parcel`` per input batch and ``bucket``.

    If the lines have a parity sketch (``outline``), ``outlines`` holds the records' sketches.
    """
    for batch in batches:
        packed_seeds = list(iter_text_bytes(batch["seeds"]))
        seeds = np.frombuffer(b"".join(packed_seeds), _SEED_DTYPE)
        line_rows = np.repeat(
            np.arange(len(packed_seeds)),
            [len(blob) // _SEED_DTYPE.itemsize for blob in packed_seeds],
        )
        buckets, pass_ids = np.divmod(seeds["seed"] % (n_turns * n_buckets), n_turns)
        selected = np.flatnonzero(pass_ids == pass_id)
        sort_key = buckets[selected].astype(np.min_scalar_type(n_buckets))
        selected = selected[sort_key.argsort(kind="stable")]
        buckets = buckets[selected]
        line_rows = line_rows[selected]
        records = np.empty(len(selected), _RECORD_DTYPE)
        for name in _SEED_DTYPE.names:
            records[name] = seeds[name][selected]
        for name in _LINE_DTYPE.names:
            records[name] = batch[name].to_numpy().take(line_rows)
        run_starts = np.flatnonzero(run_start_mask(buckets))
        bounds = np.append(run_starts, len(records))
        columns = {"bucket": buckets[run_starts], "parcel": _as_binary(records, bounds)}
        if "outline" in batch.schema.names:
            sketches = pa.LargeListArray.from_arrays(
                bounds, batch["outline"].take(line_rows)
            )
            columns["outlines"] = pc.binary_join(
                sketches, pa.scalar(b"", batch["outline"].type)
            )
        yield pa.record_batch(columns)


def unpack_seed_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    """Unpack `pack_seed_records` output into per-bucket columns for `find_close_pairs_by_seed`.

    The input must be sorted by bucket. Seeds that occur in only one line are dropped.
    """
    packed_rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, bucket_rows in groupby(packed_rows, itemgetter(0)):
        payload, *sketches = map(b"".join, list(zip(*bucket_rows))[1:])
        records = np.frombuffer(payload, _RECORD_DTYPE)
        order = records["seed"].argsort()
        run_ids = np.cumsum(run_start_mask(records["seed"][order]))
        is_shared = np.bincount(run_ids)[run_ids] > 1
        if len(order := order[is_shared]):
            order = order[(run_ids[is_shared] << 32 | records["at"][order]).argsort()]
            shared = records.take(order)
            columns = {name: shared[name].copy() for name in _RECORD_DTYPE.names}
            if sketches:
                bits = np.frombuffer(sketches[0], np.uint8)
                unsorted_sketches = _as_binary(bits, _sketch_offsets(records["length"]))
                columns["outline"] = pa.DictionaryArray.from_arrays(
                    order, unsorted_sketches
                )
            yield columns


@stored_step
def short_links(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Find all similar pairs below the first band. ``lines`` is as in `find_candidate_pairs`."""

    @F.arrow_udf("STRUCT<letters LONG, bigrams LONG>")
    def ngram_bitmasks(batch: pa.Array) -> pa.Array:
        masks = []
        for width in (1, 2):
            hashes, lengths = ngram_hashes(batch.to_pylist(), width)
            mask = np.bitwise_or.reduceat(
                1 << hashes % BITS, np.cumsum(lengths) - lengths
            )
            masks.append(mask.view(np.int64))
        return pa.StructArray.from_arrays(masks, ["letters", "bigrams"])

    short_lines = lines.filter(F.col("length") < min(LENGTH_BANDS)).hint("rebalance")
    short_lines = materialize(
        short_lines.select("*", F.inline(F.array(ngram_bitmasks("wording"))))
    )
    schema = "longer INT, start INT, width INT, length INT, at INT"
    probes = from_records(
        lines.sparkSession, list(segment_probes(min_similarity)), schema
    )

    def build_join_keys(positions: DataFrame) -> DataFrame:
        key = F.xxhash64("longer", "start", F.expr("substring(wording, at + 1, width)"))
        return short_lines.join(F.broadcast(positions), "length").select(
            *short_lines.columns, key.alias("key")
        )

    segments = build_join_keys(probes.filter("length = longer AND at = start"))
    pairs = (
        segments.alias("a")
        .hint("merge")
        .join(build_join_keys(probes).alias("b"), "key")
    )
    max_edits = _max_edits_column(min_similarity)
    # An edit removes at most one character and two bigrams from either line.
    is_similar = (
        (F.expr("bit_count(a.bigrams & ~b.bigrams)") <= 2 * max_edits)
        & (F.expr("bit_count(b.bigrams & ~a.bigrams)") <= 2 * max_edits)
        & (F.expr("bit_count(a.letters & ~b.letters)") <= max_edits)
        & (
            F.expr("bit_count(b.letters & ~a.letters) + a.length - b.length")
            <= max_edits
        )
        & (F.levenshtein("a.wording", "b.wording") <= max_edits)
    )
    return _distinct_pair_ids(pairs.filter(_is_ordered_cross_group_pair() & is_similar))


def _as_binary(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``records`` at consecutive ``bounds``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * records.itemsize)
    buffers = [None, offsets, pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _leading_ngram_hashes(
    lines: list[str], width: int, lengths: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the first ``counts`` `ngram_hashes` of each line, computed by window doubling."""
    padded = ("\n" * width).join([*lines, ""])
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes, window = code_points, 1
    for is_odd in map(int, f"{width:b}"[1:]):
        doubled = hashes[:-window] * np.uint64(
            pow(_NGRAM_HASH_MULTIPLIER, window, 1 << BITS)
        )
        doubled += hashes[window:]
        hashes, window = doubled, 2 * window + is_odd
        if is_odd:
            hashes = hashes[:-1]
            hashes *= _NGRAM_HASH_MULTIPLIER
            hashes += code_points[window - 1 :]
    run_lengths = np.column_stack([counts, lengths + width - counts]).ravel()
    keep_mask = np.tile([True, False], len(lines)).repeat(run_lengths)
    return splitmix64(hashes[keep_mask[: len(hashes)]], 0)


def _bottom_k_ranks(
    ranks: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to `N_SEEDS` of each run's smallest distinct ranks below its limit.

    Returns the index of each rank's first occurrence and the count per run.
    """
    below_limit = np.flatnonzero(ranks < np.repeat(limits, lengths))
    n_below_limit = np.diff(below_limit.searchsorted(np.cumsum(lengths)), prepend=0)
    key_prefixes = np.arange(len(lengths), dtype=np.uint64) << _RANK_BITS
    keys = np.repeat(key_prefixes, n_below_limit) | ranks[below_limit]
    order = keys.argsort()
    key_starts = np.flatnonzero(run_start_mask(keys[order]))
    run_starts = keys[order[key_starts]].searchsorted(key_prefixes)
    counts = np.minimum(np.diff(run_starts, append=len(key_starts)), N_SEEDS)
    return (
        np.minimum.reduceat(below_limit[order], key_starts)[
            concat_ranges(run_starts, counts)
        ],
        counts,
    )


def _sketch_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum((lengths + 7) // 8))


def _hamming_distance(
    columns: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    differences = (
        (columns[name][a] ^ columns[name][b]).view(np.uint64)
        for name in _FINGERPRINT_COLUMNS
    )
    return sum(np.bitwise_count(bits).astype(np.uint16) for bits in differences)


def _max_edits(length: np.ndarray, min_similarity: float) -> np.ndarray:
    return np.floor(length * (1 - min_similarity) + 1e-6).astype(np.int64)


def _min_indels(offset_diff: np.ndarray, length_diff: np.ndarray) -> np.ndarray:
    """Return the minimum insertions and deletions needed to align two lines on a shared seed."""
    return np.abs(offset_diff) + np.abs(length_diff - offset_diff)


@stored_step
def _find_band_pairs(
    band: DataFrame, start: int, n_bytes: int, n_turns: int, min_similarity: float
) -> DataFrame:
    """Run `find_sketch_filtered_pairs` over one band, returning the ids ``a`` and ``b``.

    The band's ``n_bytes`` of seed records are shuffled in ``n_turns`` passes. A row with a non-null
    ``seed`` is not a pair: it records that line ``b`` belongs to dense cluster ``a``.
    """
    min_buckets = _MIN_BUCKETS_PER_PARTITION * shuffle_partitions(band.sparkSession)
    n_buckets = max(min_buckets, n_bytes // n_turns // _BYTES_PER_BUCKET)

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            with_line_signatures(batch, start).drop_columns("wording")
            for batch in batches
        )

    def pack(
        pass_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return pack_seed_records(
            batches if n_turns > 1 else add_signatures(batches),
            pass_id,
            n_buckets,
            n_turns,
        )

    def to_batch(
        a: np.ndarray, b: np.ndarray, seeds: np.ndarray | None = None
    ) -> pa.RecordBatch:
        seeds = pa.nulls(len(a), pa.int64()) if seeds is None else seeds
        starts = np.full(len(a), start, np.int32)
        return pa.record_batch({"a": a, "b": b, "start": starts, "seed": seeds})

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in unpack_seed_records(batches):
            in_cluster, cluster_ids = find_dense_clusters_by_seed(
                columns, LENGTH_BANDS[start][2]
            )
            if len(cluster_ids):
                yield to_batch(
                    cluster_ids, columns["id"][in_cluster], columns["seed"][in_cluster]
                )
                unclustered = np.flatnonzero(~in_cluster)
                columns = {
                    name: values.take(unclustered) for name, values in columns.items()
                }
            for pairs in filter(
                np.size, find_sketch_filtered_pairs(columns, start, min_similarity)
            ):
                yield to_batch(*columns["id"][pairs])

    if n_turns > 1:
        schema = f"{band.drop('wording').schema.toDDL()}, {SIGNATURE_SCHEMA}"
        band = materialize(band.mapInArrow(add_signatures, schema))

    def find_pairs_in_pass(pass_id: int) -> DataFrame:
        packed = band.mapInArrow(
            partial(pack, pass_id), "bucket LONG, parcel BINARY, outlines BINARY"
        )
        partitioned = packed.repartition("bucket").sortWithinPartitions("bucket")
        return partitioned.mapInArrow(
            find_pairs, "a LONG, b LONG, start INT, seed LONG"
        )

    materialized_passes = [
        materialize(find_pairs_in_pass(pass_id)) for pass_id in range(1, n_turns)
    ]
    return reduce(DataFrame.union, materialized_passes, find_pairs_in_pass(0))


def _in_band(start: int, end: float, min_similarity: float) -> Column:
    return (F.col("length") >= int(min_similarity * start)) & (F.col("length") < end)


def _max_edits_column(min_similarity: float) -> Column:
    return F.floor(F.col("a.length") * (1 - min_similarity) + 1e-6)


def _is_ordered_cross_group_pair() -> Column:
    """Check that the lines are in different groups and ``a`` is the longer, with ties by id."""
    in_order = F.expr("if(a.length = b.length, a.id < b.id, a.length > b.length)")
    return in_order & F.expr("a.group != b.group")


def _distinct_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("a.id AS a", "b.id AS b").distinct()
