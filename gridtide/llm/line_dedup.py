"""Exact and near-duplicate line removal.

Lines are normalised and fingerprinted, and exact duplicates are merged. Close fingerprints produce
candidate pairs, which are verified by edit distance. Each connected component keeps its first
occurrence. Lines have so few words that changing one often flips too many fingerprint bits, so
each line has several fingerprints, and a match on any of them produces a candidate.

Edit distance is expensive, so initially only a spanning forest of the candidates is verified. When
an edge fails, all remaining candidates between the affected components are verified too. The
components are therefore identical to those from verifying every candidate.

Word-level fingerprints find large near-duplicate clusters cheaply, but miss short lines and typos.
A second, character-level search (`gridtide.llm.line_pairs`) generates candidates between the
components found so far.
"""

import math
import re
from bisect import bisect
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gridtide.llm.batches import iter_text_bytes, pieces, concat_ranges, splitmix64
from gridtide.llm.components import connected_components, with_roots
from gridtide.llm.edit_bands import within_edit_distance
from gridtide.llm.expressions import between, let, text
from gridtide.llm.line_crowds import crowd_links
from gridtide.llm.line_pairs import (
    find_candidate_pairs,
    passes_ngram_count_filter,
    short_links,
)
from gridtide.llm.pigeonhole import find_close_pairs
from gridtide.llm.simhash import weighted_simhash
from gridtide.llm.tables import (
    DOCUMENT_KEY,
    materialize,
    stored_step,
    text_hash,
    join_on_document_key,
)

N_FINGERPRINTS = 3
MAX_DISTANCE = 3
MIN_SIMILARITY = 0.8

# A normalised line is keyed by its 128-bit hash, and an occurrence by document and line number.
_LINE_KEY = ("high", "low")
_POSITION_KEY = (*DOCUMENT_KEY, "line_no")
_BYTES_PER_BATCH = 1 << 17
_LINES_PER_BATCH = 2048
_CHUNK_CHARS = 4096
# Up to this length, computing the exact edit distance is as cheap as bounding it.
_SHORT_LINE_CHARS = 80
# Up to this length, verifying pairs in batches is faster than checking bounds per pair.
_MAX_BATCHED_CHARS = 4096
_PAIR_BYTES_PER_BATCH = 1 << 22
_EARLY_EXIT_INTERVAL = 32
_FEATURE_BYTES = 8
# A fingerprint shared by more lines than this is a dense cluster; further blocking cannot split it.
_DENSE_CLUSTER_SIZE = 32

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() or chr(code) == "\n" else 32
    for code in range(256)
)
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
# Latin-1, general and CJK punctuation; and Thai, kana and Han, which are written without spaces.
_NON_ASCII_PUNCTUATION = (
    r"\x80-\xBF\N{EN QUAD}-\N{WORD JOINER}\N{IDEOGRAPHIC SPACE}-〃〈-】！-／：-＠"
)
_UNSPACED_SCRIPTS = "ก-๛ぁ-ヿ㐀-鿿"
_PUNCTUATION_OR_UNSPACED_PATTERN = re.compile(
    f"[{_NON_ASCII_PUNCTUATION}{_UNSPACED_SCRIPTS}]"
)
_PUNCTUATION_PATTERN = re.compile(f"[{_NON_ASCII_PUNCTUATION}]")


def remove_duplicate_lines(
    docs: DataFrame,
    *,
    max_distance: int = MAX_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
    n_fingerprints: int = N_FINGERPRINTS,
) -> DataFrame:
    """Deduplicate lines, adding ``removed_lines`` (0-based line numbers) and ``kept_text``.

    Two `normalised_lines` are linked if they pass `are_similar`. Below 40 characters, every such
    pair is found. Longer lines are compared if one of their `line_fingerprints` is within Hamming
    distance ``max_distance``, or if `find_candidate_pairs` returns them. Each connected component
    keeps the occurrence with the smallest ``doc_id`` and line number, both within and across
    documents. Retained lines are not modified.

    Lines without a letter or digit are always kept, so null and empty texts are unchanged. Rows
    with the same id and text count as one document and get identical results; different texts with
    the same id are ordered by hash. Rows with a null id are excluded from deduplication and pass
    through. Empty input yields empty output. Lines are compared in full, regardless of length.
    Existing columns with the output names are overwritten.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", text().alias("text")
    )
    removed_lines = F.col("removed_lines")
    kept_segments = let(
        F.split("text", "\n"),
        lambda lines: between(
            removed_lines,
            F.transform(removed_lines, lambda line_no: line_no + 1),
            F.size(lines),
            lambda start, length: F.slice(lines, start, length),
        ),
    )
    kept_text = F.when(
        removed_lines.isNotNull(), F.array_join(F.flatten(kept_segments), "\n")
    )
    removals = _find_lines_to_remove(
        texts, n_fingerprints, max_distance, min_similarity
    )
    return join_on_document_key(docs, removals).withColumns(
        {
            "removed_lines": F.coalesce(removed_lines, F.array()),
            "kept_text": kept_text.otherwise(F.col("text")),
        }
    )


def normalised_lines(content: bytes) -> list[bytes]:
    """Split text into lowercased lines with punctuation removed and whitespace collapsed.

    In scripts without spaces, each character is a word. Digits are masked to 0 when they make up at
    most a fifth of the line, so boilerplate differing only by date matches but numeric rows do not.
    """
    if content.isascii():
        content = content.lower()
    else:
        spaced = _PUNCTUATION_OR_UNSPACED_PATTERN.sub(
            lambda match: (
                " " if _PUNCTUATION_PATTERN.match(match[0]) else f" {match[0]} "
            ),
            content.decode(errors="replace").lower(),
        )
        content = spaced.encode()
    content = content.translate(_ASCII_PUNCTUATION_TO_SPACE)
    while len(collapsed := content.replace(b"  ", b" ")) < len(content):
        content = collapsed
    lines = map(bytes.strip, content.split(b"\n"))
    if content.translate(_DIGITS_TO_ZERO) != content:
        lines = map(_mask_sparse_digits, lines)
    return list(lines)


def line_fingerprints(
    lines: list[bytes], n_fingerprints: int = N_FINGERPRINTS
) -> np.ndarray:
    """Compute a row of independent SimHashes per line. Lines must be normalised and non-empty."""
    fingerprints = np.empty((len(lines), n_fingerprints), np.int64)
    for start in range(0, len(lines), _LINES_PER_BATCH):
        batch = slice(start, start + _LINES_PER_BATCH)
        fingerprints[batch] = weighted_simhash(
            *_feature_hashes(lines[batch]), n_fingerprints
        )
    return fingerprints


def are_similar(one: str, other: str, min_similarity: float) -> bool:
    """Return whether `edit_distance` is at most ``1 - min_similarity`` times the longer length.

    Aligning word by word, or chunk by chunk for long lines, gives a linear-time upper bound on the
    distance, which is enough to accept almost all near-duplicates.
    """
    min_len, max_len = sorted((len(one), len(other)))
    max_edits = max_len - round(min_similarity * max_len, 9)
    if max_len - min_len > max_edits:
        return False
    if edit_distance_upper_bound(one, other) <= max_edits:
        return True
    if min_len > _SHORT_LINE_CHARS:
        if not passes_ngram_count_filter(
            *sorted((one, other), key=len), int(max_edits)
        ):
            return False
    n_chunks = max_len // _CHUNK_CHARS

    def split_chunks(line: str) -> list[str]:
        return [
            line[len(line) * i // n_chunks : len(line) * (i + 1) // n_chunks]
            for i in range(n_chunks)
        ]

    if (
        n_chunks > 1
        and sum(map(edit_distance, split_chunks(one), split_chunks(other))) <= max_edits
    ):
        return True
    return edit_distance(one, other, max_edits) <= max_edits


def edit_distance_upper_bound(one: str, other: str) -> int:
    """Return an upper bound on `edit_distance`: the character cost of a greedy word alignment."""
    left = one.split(" ")
    right = other.split(" ")
    cost = 0
    while left and right:
        if left[-1] == right[-1]:
            del left[-1], right[-1]
        elif left[-2:-1] == right[-1:]:
            cost += len(left.pop()) + 1
        elif right[-2:-1] == left[-1:]:
            cost += len(right.pop()) + 1
        else:
            cost += max(len(left.pop()), len(right.pop()))
    return cost + sum(len(word) + 1 for word in left + right)


def edit_distance(one: str, other: str, limit: float = math.inf) -> int:
    """Compute the Levenshtein distance using Myers's bit-parallel algorithm (JACM 1999).

    Spark's built-in function fills the DP matrix cell by cell, which is too slow for very long
    lines. The diagonal ending in the final distance is non-decreasing, so this exits early with the
    first value it observes above ``limit``.
    """
    for _ in ("prefix", "suffix"):
        mismatches = (i for i, pair in enumerate(zip(one, other)) if pair[0] != pair[1])
        common_len = next(mismatches, min(len(one), len(other)))
        one, other = one[common_len:][::-1], other[common_len:][::-1]
    shorter, longer = sorted((one, other), key=len)
    char_masks: dict[str, int] = {}
    for i, char in enumerate(longer):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    # Bit i of vp / vn marks a +1 / -1 vertical delta from row i to i + 1 in the current column.
    full_mask = (1 << len(longer)) - 1
    vp, vn = full_mask, 0
    distance = length_diff = len(longer) - len(shorter)
    offset = 0
    while offset < len(shorter) and distance <= limit:
        for char in shorter[offset : offset + _EARLY_EXIT_INTERVAL]:
            eq = char_masks.get(char, 0)
            d0 = (((eq & vp) + vp) ^ vp | eq | vn) & full_mask
            hp = (vn | (d0 | vp) ^ full_mask) << 1 | 1
            vp = ((vp & d0) << 1 | (d0 | hp) ^ full_mask) & full_mask
            vn = hp & d0
        offset = min(offset + _EARLY_EXIT_INTERVAL, len(shorter))
        above_diagonal = (1 << offset + length_diff) - 1
        distance = (
            offset
            + (vp & above_diagonal).bit_count()
            - (vn & above_diagonal).bit_count()
        )
    return distance


def _mask_sparse_digits(line: bytes) -> bytes:
    masked = line.translate(_DIGITS_TO_ZERO)
    return masked if 5 * masked.count(b"0") <= len(masked) else line


def _feature_hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each 8-byte chunk of every word, and the number of hashes per line.

    This gives long words more weight in the fingerprint, as they have in the edit distance.
    """
    content = b" ".join([*lines, bytes(_FEATURE_BYTES)])
    ends = np.flatnonzero(np.frombuffer(content, np.uint8) == ord(" "))
    starts = np.append(0, ends[:-1] + 1)
    counts = -((starts - ends) // _FEATURE_BYTES)
    chunk_starts = np.repeat(starts, counts) + _FEATURE_BYTES * concat_ranges(
        np.zeros_like(counts), counts
    )
    excess_bytes = np.maximum(
        chunk_starts + _FEATURE_BYTES - np.repeat(ends, counts), 0
    ).astype(np.uint64)
    byte_windows = np.ndarray(
        len(content) - _FEATURE_BYTES, "<u8", content, strides=(1,)
    )
    line_ends = np.cumsum([len(line) + 1 for line in lines])
    hashes_per_line = np.diff(np.searchsorted(chunk_starts, line_ends), prepend=0)
    return (
        splitmix64(byte_windows[chunk_starts].byteswap() >> 8 * excess_bytes, 0),
        hashes_per_line,
    )


@stored_step
def _find_lines_to_remove(
    texts: DataFrame, n_fingerprints: int, max_distance: int, min_similarity: float
) -> DataFrame:
    occurrences = materialize(_extract_line_occurrences(texts))
    distinct_lines = occurrences.groupBy(*_LINE_KEY).agg(
        F.min(F.struct(*_POSITION_KEY)).alias("place"), F.count("*").alias("n_copies")
    )
    lines = materialize(
        distinct_lines.withColumn("id", F.monotonically_increasing_id())
    )
    groups = _cluster_lines(lines, texts, n_fingerprints, max_distance, min_similarity)

    memberships = groups.toDF("id", "group").union(
        groups.select("root", "root").distinct()
    )
    duplicates = materialize(
        lines.join(memberships, "id", "left")
        .filter("n_copies > 1 OR group IS NOT NULL")
        .select(*_LINE_KEY, "place", F.coalesce("group", "id").alias("group"))
    )
    first_occurrences = materialize(
        duplicates.groupBy("group").agg(F.min("place").alias("keeper"))
    )
    grouped_occurrences = occurrences.join(
        duplicates.join(first_occurrences, "group"), list(_LINE_KEY)
    )
    return (
        grouped_occurrences.filter(F.struct(*_POSITION_KEY) != F.col("keeper"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    )


def _extract_line_occurrences(texts: DataFrame) -> DataFrame:
    """Return the position and hash key of every non-empty normalised line."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_numbers, digests, doc_ends = [], [], []
            for content in iter_text_bytes(batch["text"]):
                lines = normalised_lines(content)
                line_numbers += compress(range(len(lines)), lines)
                digests.append(b"".join(map(xxh3_128_digest, filter(None, lines))))
                doc_ends.append(len(line_numbers))
            doc_indices = np.repeat(np.arange(len(batch)), np.diff(doc_ends, prepend=0))
            doc_keys = [batch[name].take(doc_indices) for name in DOCUMENT_KEY]
            line_keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            fields = [*doc_keys, np.array(line_numbers, np.int32), *line_keys]
            yield pa.record_batch(fields, [*_POSITION_KEY, *_LINE_KEY])

    versioned = texts.select("*", text_hash())
    doc_key_schema = versioned.select(*DOCUMENT_KEY).schema.toDDL()
    return versioned.mapInArrow(
        hash_lines, f"{doc_key_schema}, line_no INT, high LONG, low LONG"
    )


@stored_step
def _cluster_lines(
    lines: DataFrame,
    texts: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    min_similarity: float,
) -> DataFrame:
    """Compute connected components over the verified edges between distinct lines."""
    # Sort by length so that reading one length band can skip the data pages of the others.
    sorted_lines = _with_line_text(lines, texts, n_fingerprints).sortWithinPartitions(
        "length"
    )
    wordings = materialize(sorted_lines, compression="zstd")
    candidates = _spanning_candidates(wordings, max_distance)
    candidate_lines = _filter_lines_by_id(wordings, _explode_pair_ids(candidates))
    checked = materialize(_verified(candidates, candidate_lines, min_similarity))
    groups = connected_components(checked.filter("similar").select("a", "b"))
    remaining = _remaining_candidates(checked, groups, candidate_lines, max_distance)
    new_edges = _find_cross_group_edges(
        remaining, wordings.drop("fingerprints"), groups, min_similarity
    )
    return (
        groups if new_edges.isEmpty() else connected_components(groups.union(new_edges))
    )


def _find_cross_group_edges(
    simhash_pairs: DataFrame,
    wordings: DataFrame,
    groups: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Find edges between ``groups`` from ``simhash_pairs`` and the character-level search."""
    grouped = with_roots(wordings, groups, "id", "group")
    candidates = find_candidate_pairs(grouped, min_similarity)
    pairs = materialize(simhash_pairs.union(candidates.pairs).distinct())
    candidate_lines = _filter_lines_by_id(
        wordings, _explode_pair_ids(pairs).union(candidates.crowds.select("id"))
    )
    checked = _verified(pairs, candidate_lines, min_similarity, _MAX_BATCHED_CHARS)
    edges = materialize(checked.filter("similar").select("a", "b"))
    if not candidates.crowds.isEmpty():
        lines = with_roots(candidate_lines, groups, "id", "group")
        verifier = partial(
            _verify_pairs,
            min_similarity=min_similarity,
            batched_letters=_MAX_BATCHED_CHARS,
        )
        edges = edges.union(
            crowd_links(candidates.crowds, lines, min_similarity, verifier)
        )
    return edges.union(short_links(grouped, min_similarity))


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id"))


def _filter_lines_by_id(wordings: DataFrame, ids: DataFrame) -> DataFrame:
    return materialize(wordings.join(materialize(ids.distinct()), "id"))


def _remaining_candidates(
    checked: DataFrame, groups: DataFrame, wordings: DataFrame, max_distance: int
) -> DataFrame:
    """Return all close pairs between ``groups`` incident to a failed `_spanning_candidates` edge."""
    failed = with_roots(checked.filter("NOT similar"), groups, "a", "a_group")
    failed = with_roots(failed, groups, "b", "b_group").filter("a_group != b_group")
    affected_groups = failed.select(
        F.explode(F.array("a_group", "b_group")).alias("group")
    )
    affected_groups = materialize(affected_groups.distinct())
    if affected_groups.isEmpty():
        return checked.select("a", "b").filter(F.lit(False))
    members = with_roots(_explode_fingerprints(wordings), groups, "id", "group")
    return _cross_group_candidates(
        materialize(members.join(affected_groups, "group")), max_distance
    )


def _explode_fingerprints(lines: DataFrame) -> DataFrame:
    return lines.select(
        "id", F.posexplode("fingerprints").alias("family", "fingerprint")
    )


@stored_step
def _spanning_candidates(lines: DataFrame, max_distance: int) -> DataFrame:
    """Return candidate pairs spanning all close lines, with one representative per dense cluster."""
    fingerprints = _explode_fingerprints(lines)
    join_key = ["family", "fingerprint"]
    sizes = fingerprints.groupBy(join_key).agg(
        F.min("id").alias("a"), F.count("*").alias("n_lines")
    )
    dense_clusters = materialize(
        sizes.filter(F.col("n_lines") > _DENSE_CLUSTER_SIZE).drop("n_lines")
    )
    dense_pairs = (
        fingerprints.join(dense_clusters, join_key)
        .filter("a != id")
        .selectExpr("a", "id AS b")
    )
    representatives = fingerprints.join(dense_clusters, join_key, "left").filter(
        "a IS NULL OR a = id"
    )
    close_pairs = find_close_pairs(
        representatives, max_distance, spanning=True, within="family"
    ).select("a", "b")
    return dense_pairs.union(close_pairs).distinct()


def _cross_group_candidates(members: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs of close lines that are not yet in the same group."""
    group_fingerprints = members.selectExpr(
        "group AS id", "family", "fingerprint"
    ).distinct()
    pairs = find_close_pairs(
        materialize(group_fingerprints), max_distance, spanning=False, within="family"
    )
    pairs = pairs.withColumnsRenamed({"a": "a_group", "b": "b_group"})
    for side in ("a", "b"):
        join_key = [f"{side}_group", f"{side}_fingerprint"]
        pairs = pairs.join(
            members.select("group", "fingerprint", "id").toDF(*join_key, side), join_key
        )
    return pairs.select("a", "b").distinct()


def _with_line_text(
    lines: DataFrame, texts: DataFrame, n_fingerprints: int
) -> DataFrame:
    """Return ``wording``, ``length`` and ``fingerprints`` per ``id``, from its first occurrence."""

    def read_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines_by_doc = map(normalised_lines, iter_text_bytes(batch["text"]))
        selected = [
            doc_lines[n]
            for doc_lines, line_numbers in zip(
                lines_by_doc, batch["line_no"].to_pylist()
            )
            for n in line_numbers
        ]
        wordings = pa.array(selected, pa.string())
        fingerprints = line_fingerprints(selected, n_fingerprints)
        offsets = np.arange(0, fingerprints.size + 1, n_fingerprints, np.int32)
        return pa.record_batch(
            {
                "id": batch["id"].flatten(),
                "wording": wordings,
                "length": pc.utf8_length(wordings),
                "fingerprints": pa.ListArray.from_arrays(offsets, fingerprints.ravel()),
            }
        )

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                read_batch(batch[rows])
                for rows in pieces(batch["text"], _BYTES_PER_BATCH)
            )

    line_positions = lines.groupBy("place.doc_id", "place.version").agg(
        F.collect_list(F.struct("id", "place.line_no")).alias("line")
    )
    # Deduplicate documents in the join's shuffle, so the extracted lines need no further shuffle.
    documents = texts.select("*", text_hash()).repartition(*DOCUMENT_KEY)
    documents = documents.dropDuplicates(list(DOCUMENT_KEY))
    joined = documents.join(line_positions, list(DOCUMENT_KEY)).select(
        "text", "line.id", "line.line_no"
    )
    schema = "id LONG, wording STRING, length INT, fingerprints ARRAY<LONG>"
    return joined.mapInArrow(read_lines, schema)


def _verify_pairs(
    ours: list[str], theirs: list[str], min_similarity: float, batched_letters: int
) -> np.ndarray:
    """Return a boolean mask of the line pairs that are similar.

    Lines of up to ``batched_letters`` characters are checked with `within_edit_distance`, and
    longer ones with `are_similar`. Both are exact.
    """
    pairs = [sorted(pair, key=len) for pair in zip(ours, theirs)]
    longer_lens = np.array([len(line) for _, line in pairs])
    max_edits = np.floor(
        longer_lens - np.round(min_similarity * longer_lens, 9)
    ).astype(int)
    stripped_pairs = [_strip_common_affixes(*pair) for pair in pairs]
    is_similar = (
        np.array([len(stripped) for _, stripped in stripped_pairs]) <= max_edits
    )
    is_long = ~is_similar & (longer_lens > batched_letters)
    is_batched = ~is_similar & ~is_long
    is_similar[is_batched] = within_edit_distance(
        list(compress(stripped_pairs, is_batched)), max_edits[is_batched]
    )
    is_similar[is_long] = [
        are_similar(*pair, min_similarity) for pair in compress(pairs, is_long)
    ]
    return is_similar


def _strip_common_affixes(shorter: str, longer: str) -> list[str]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    prefix_len = bisect(
        range(1, len(shorter) + 1), False, key=lambda n: shorter[:n] != longer[:n]
    )
    shorter, longer = shorter[prefix_len:], longer[prefix_len:]
    suffix_len = bisect(
        range(1, len(shorter) + 1), False, key=lambda n: shorter[-n:] != longer[-n:]
    )
    return [line[: len(line) - suffix_len] for line in (shorter, longer)]


def _verified(
    pairs: DataFrame,
    wordings: DataFrame,
    min_similarity: float,
    batched_letters: int = 0,
) -> DataFrame:
    """Return each pair ``(a, b)`` with a ``similar`` flag computed by `_verify_pairs`."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch["a_wording"], _PAIR_BYTES_PER_BATCH):
                chunk = batch[rows]
                sides = [chunk[f"{side}_wording"].to_pylist() for side in ("a", "b")]
                is_similar = _verify_pairs(*sides, min_similarity, batched_letters)
                yield chunk.select(["a", "b"]).append_column(
                    "similar", pa.array(is_similar)
                )

    for side in ("a", "b"):
        pairs = pairs.join(
            wordings.select("id", "wording").toDF(side, f"{side}_wording"), side
        )
    return pairs.mapInArrow(verify, "a LONG, b LONG, similar BOOLEAN")
