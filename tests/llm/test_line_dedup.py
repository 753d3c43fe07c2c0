"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtide.llm import edit_bands, simhash
from gridtide.llm.batches import splitmix64
from gridtide.llm.line_dedup import (
    _verified,
    are_similar,
    edit_distance,
    line_fingerprints,
    normalised_lines,
    remove_duplicate_lines,
    edit_distance_upper_bound,
)
from gridtide.llm.line_pairs import (
    find_close_pairs_by_seed,
    unpack_seed_records,
    pack_seed_records,
)
from gridtide.llm.pigeonhole import find_close_pairs_in_buckets
from tests.llm.corpus import (
    ALL_ROWS,
    as_multiset,
    make_documents,
    replace_words,
    generate_prose,
    roots,
    documents_from_texts,
)
from tests.support import table, values


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def min_hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum Hamming distance between corresponding fingerprints of two lines."""
    return np.bitwise_count((left ^ right).view(np.uint64)).min(axis=-1)


def fingerprints(*lines: str) -> np.ndarray:
    return line_fingerprints(normalised_lines("\n".join(lines).encode()))


def add_typos(line: str, n_typos: int, rng: random.Random) -> str:
    chars = list(line)
    for i in rng.sample(range(len(line)), n_typos):
        chars[i] = rng.choice(["", rng.choice("bcfgh"), chars[i] + rng.choice("bcfgh")])
    return "".join(chars)


def expected_removals(rows: list[tuple]) -> set[tuple]:
    occurrences = {}
    for doc_id, text, _ in rows:
        for line_no, line in enumerate(normalised_lines((text or "").encode())):
            if line and doc_id is not None:
                occurrences.setdefault(line.decode(), set()).add(
                    (doc_id, line_no, text)
                )
    edges = [
        (min(occurrences[a]), min(occurrences[b]))
        for a, b in combinations(occurrences, 2)
        if 5 * abs(len(a) - len(b)) <= max(len(a), len(b))
        and 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    return set().union(*occurrences.values()) - set(
        roots(map(min, occurrences.values()), edges).values()
    )


@settings(max_examples=500, deadline=None)
@given(st.text("abé", max_size=70), st.text("abc", max_size=70))
def test_edit_distance_matches_reference_levenshtein(left, right):
    assert edit_distance(left, right) == levenshtein(left, right)


@settings(max_examples=500, deadline=None)
@given(st.text("ab ", max_size=40), st.text("ab ", max_size=40))
def test_upper_bound_is_never_below_edit_distance(left, right):
    assert edit_distance_upper_bound(left, right) >= edit_distance(left, right)


@pytest.mark.parametrize(
    "n_words, n_edits, share", [(10, 1, 0.3), (25, 1, 0.9), (100, 3, 0.95)]
)
def test_edited_lines_are_candidates_and_unrelated_lines_are_not(
    n_words, n_edits, share
):
    rng = random.Random(0)
    lines = [generate_prose(seed, n_words) for seed in range(1000)]
    variants = [
        replace_words(line, *rng.sample(range(n_words), n_edits)) for line in lines
    ]
    hashes = fingerprints(*lines)
    assert (min_hamming_distance(hashes, fingerprints(*variants)) <= 3).mean() > share
    assert min_hamming_distance(hashes[1:], hashes[:-1]).min() > 3


def test_fingerprints_do_not_depend_on_the_neighbouring_lines():
    lines = [
        "a",
        "x" * 8,
        "x" * 9,
        "echo " * 5000,
        *(generate_prose(n, n % 40 + 1) for n in range(2100)),
    ]
    assert np.array_equal(
        fingerprints(*lines), np.vstack([fingerprints(line) for line in lines])
    )
    assert line_fingerprints([]).size == 0


def test_bucket_search_yields_exact_close_pairs_in_batches():
    buckets = np.repeat(np.arange(5), [3, 1, 2000, 40, 2])
    hashes = np.random.default_rng(0).integers(0, 64, len(buckets), np.uint64)
    is_close = np.bitwise_count(hashes[:, None] ^ hashes) <= 3
    expected = np.flatnonzero(np.triu(is_close & (buckets[:, None] == buckets), 1))
    batches = list(find_close_pairs_in_buckets(buckets, hashes, 3))
    assert len(batches) > 1
    assert np.array_equal(np.sort([len(buckets), 1] @ np.hstack(batches)), expected)


def test_similarity_of_very_long_lines_uses_exact_distance():
    line = generate_prose(10, 100_000)
    assert are_similar(line, replace_words(line, 0, 50_000, 99_999), 0.8)
    assert are_similar(line[:20_000], line[2000:22_000], 0.8)
    assert not are_similar(line[:20_000], line[2100:22_100], 0.8)


@pytest.mark.parametrize("max_distance", [3, 5])
def test_line_dedup_matches_brute_force(spark, max_distance):
    # Reordered words keep the fingerprint but fail the edit distance check, which invalidates
    # the initial spanning forest.
    rng = random.Random(0)
    line = generate_prose(9, 120)
    permutations = [line, *(" ".join(rng.sample(line.split(), 120)) for _ in range(3))]
    variants = [
        replace_words(rng.choice(permutations), *rng.sample(range(120), n % 3))
        for n in range(60)
    ]
    rows = ALL_ROWS + [(100 + n, "\n".join(variants[n::30]), "web") for n in range(30)]
    removals = expected_removals(rows)
    actual = remove_duplicate_lines(
        make_documents(spark, rows), max_distance=max_distance
    ).collect()
    assert as_multiset(row[:3] for row in actual) == as_multiset(rows)
    for row in actual:
        removed_line_nos = sorted(
            n for doc_id, n, text in removals if (doc_id, text) == row[:2]
        )
        kept_lines = [
            line
            for n, line in enumerate((row.text or "").split("\n"))
            if n not in removed_line_nos
        ]
        assert (row.removed_lines, row.kept_text) == (
            removed_line_nos,
            row.text and "\n".join(kept_lines),
        )


def test_keeps_first_occurrence_and_blank_lines(spark):
    line = generate_prose(8, 400)
    docs = documents_from_texts(
        spark,
        f"Café – open!\n---\n{line}",
        f"{replace_words(line, 7)}\n---\n\nCAFÉ, open\nNew",
    )
    kept_texts = values(remove_duplicate_lines(docs).orderBy("doc_id"), "kept_text")
    assert kept_texts == [f"Café – open!\n---\n{line}", "---\n\nNew"]


def test_normalisation_ignores_dates_but_preserves_numeric_data():
    date_lines = normalised_lines(
        b"Last changed in May 2023.\nlast changed in may 2024"
    )
    numeric_lines = normalised_lines(b"Total 1,204 77\nTotal 3,950 12")
    assert date_lines[0] == date_lines[1] and numeric_lines[0] != numeric_lines[1]


def test_keeps_first_line_of_cluster_with_identical_fingerprints(spark):
    tokens = [f"word{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(60)]
    lines = [" ".join([*tokens[1:i], tokens[0], *tokens[i:]]) for i in range(1, 60)]
    assert len(np.unique(fingerprints(*lines), axis=0)) == 1
    kept_texts = values(
        remove_duplicate_lines(documents_from_texts(spark, "\n".join(lines))),
        "kept_text",
    )
    assert kept_texts == lines[:1]


def test_detects_duplicates_with_typos_across_line_lengths(spark):
    # Each document holds a synthetic line and a copy with random typos.
    rng, rows = random.Random(0), []
    lengths = [*range(5, 33)] * 10 + [45, 70, 120, 250, 500, 1000] * 50
    for doc_id, length in enumerate(lengths):
        line = normalised_lines(generate_prose(doc_id, 300).encode())[0].decode()[
            :length
        ]
        n_typos = length // 5 + doc_id % 3 // 2 if length < 40 else length // 10
        rows.append((doc_id, f"{line}\n{add_typos(line, n_typos, rng)}", str(length)))
    actual = (
        remove_duplicate_lines(make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    short_line_removals = {
        (row.doc_id, n, row.text) for row in actual[:280] for n in row.removed_lines
    }
    assert short_line_removals == expected_removals(rows[:280])
    for length in set(lengths[280:]):
        length_group = [row for row in actual if row.source == str(length)]
        assert (
            np.mean([row.removed_lines == [1] for row in length_group]) >= 0.9
        ), length


def test_similarity_is_exact_on_both_sides_of_the_threshold():
    rng, outcomes = random.Random(0), set()
    for seed in range(1000):
        # A synthetic line and a copy with a typo count near the threshold, sometimes shifted.
        line = generate_prose(seed, 30)
        variant = add_typos(line[seed % 4 :], len(line) // 5 + rng.randint(-3, 3), rng)
        expected = 5 * edit_distance(line, variant) <= max(len(line), len(variant))
        assert are_similar(line, variant, 0.8) == expected
        outcomes.add(expected)
    assert outcomes == {False, True}


def seeded_rows(seeds: np.ndarray, groups: np.ndarray) -> dict[str, np.ndarray]:
    rng, size = np.random.default_rng(0), len(seeds)
    batch = {"seed": seeds, "group": groups, "id": rng.permutation(size)}
    batch |= {"length": rng.integers(64, 160, size), "at": rng.integers(0, 60, size)}
    batch |= {f"print_{n}": rng.integers(0, 256, size) for n in range(4)}
    return {
        name: column[np.lexsort((batch["at"], seeds))] for name, column in batch.items()
    }


def test_seed_search_yields_exact_close_aligned_pairs():
    seeds = np.repeat(np.arange(5), [2, 1, 1200, 40, 300])
    indices = np.arange(len(seeds))
    batch = seeded_rows(seeds, np.where(indices % 3, indices % 3, indices))
    a = {name: column[:, None] for name, column in batch.items()}
    b = batch
    hamming_distances = sum(
        np.bitwise_count(a[f"print_{n}"] ^ b[f"print_{n}"]) for n in range(4)
    )
    shifts = abs(a["at"] - b["at"]) + abs(a["length"] - a["at"] - b["length"] + b["at"])
    in_order = np.where(
        a["length"] == b["length"], a["id"] < b["id"], a["length"] > b["length"]
    )
    is_candidate = (a["seed"] == b["seed"]) & (a["group"] != b["group"]) & in_order
    expected = np.argwhere(
        is_candidate & (hamming_distances <= 13) & (5 * shifts <= a["length"])
    )
    actual = np.hstack(list(find_close_pairs_by_seed(batch, 13, 0.8))).T
    assert len(actual) > 1000 and sorted(actual.tolist()) == expected.tolist()


def test_seed_search_skips_comparisons_within_a_large_group(monkeypatch):
    batch = seeded_rows(np.zeros(50_000, int), np.minimum(np.arange(50_000), 2))
    sizes = []
    original_count = np.bitwise_count
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda bits: sizes.append(bits.size) or original_count(bits),
    )
    assert sum(len(a) for a, _ in find_close_pairs_by_seed(batch, 13, 0.8)) > 0
    assert sum(sizes) <= 2 * 4 * 50_000


def test_pair_verification_is_exact_across_lengths_and_unicode_scripts(spark):
    rng, lines = random.Random(0), []
    for seed in range(600):
        # A synthetic line with 2- to 4-byte characters, and a copy with a typo count near the threshold.
        line = generate_prose(seed, 1 + seed // 4).translate(
            str.maketrans("aeo", "ä語𝔬")
        )
        lines += [line, add_typos(line, len(line) // 5 + rng.randint(0, 1), rng)]
    pairs_df = spark.range(0, len(lines), 2).selectExpr("id AS a", "id + 1 AS b")
    verified_df = _verified(
        pairs_df, table(spark, "id LONG, wording STRING", *enumerate(lines)), 0.8, 500
    )
    text_pairs = zip(lines[::2], lines[1::2])
    expected = [5 * edit_distance(a, b) <= max(len(a), len(b)) for a, b in text_pairs]
    assert (
        values(verified_df.orderBy("a"), "similar") == expected
        and len(set(expected)) == 2
    )


@settings(max_examples=300, deadline=None)
@given(st.text("abé", min_size=30), st.text("abc", min_size=30), st.integers(0, 60))
def test_bounded_edit_distance_is_exact_up_to_limit(left, right, limit):
    actual = edit_distance(left, right, limit)
    expected = levenshtein(left, right)
    assert actual == expected or limit < actual < expected


def test_bounded_edit_distance_exits_early_for_unrelated_lines():
    assert 200 < edit_distance("ab" * 500, "cd" * 500, 200) < 250


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab é", max_size=90), st.text("ab 𝔬", max_size=90)),
        max_size=8,
    )
)
def test_batched_distance_check_is_exact_on_both_sides_of_the_limit(raw_pairs):
    pairs = [sorted(pair, key=len) for pair in raw_pairs]
    distances = np.array([levenshtein(*pair) for pair in pairs], int)
    assert edit_bands.within_edit_distance(pairs, distances).all()
    assert not edit_bands.within_edit_distance(pairs, distances - 1).any()


def test_batched_distance_check_is_vectorised_across_long_pairs(monkeypatch):
    rng = random.Random(0)
    pairs = []
    calls = []
    original_number = edit_bands._number
    for seed in range(600):
        # A synthetic line and a copy with typos, shifted in either direction.
        line = generate_prose(seed, 60 + seed // 10)
        variant = add_typos(line[seed % 40 :] + "x" * (seed % 50), len(line) // 10, rng)
        pairs.append(sorted((line, variant), key=len))
    is_within = np.arange(len(pairs)) % 3 > 0
    limits = np.array([edit_distance(*pair) for pair in pairs]) - ~is_within
    monkeypatch.setattr(
        edit_bands, "_number", lambda bits: calls.append(1) or original_number(bits)
    )
    assert np.array_equal(edit_bands.within_edit_distance(pairs, limits), is_within)
    assert len(calls) < sum(len(shorter) for shorter, _ in pairs) / 50


def test_shared_seeds_round_trip_with_one_row_per_batch_and_bucket():
    rng = np.random.default_rng(0)
    seeds = rng.integers(-9000, 9000, (1000, 24))
    offsets = rng.integers(0, 99, (1000, 24))
    seed_records = np.rec.fromarrays([seeds, offsets], formats="<i8,<i4")
    names = ["id", "group", "length", *(f"print_{n}" for n in range(4))]
    line_columns = {name: np.arange(1000) * (n + 1) for n, name in enumerate(names)}
    batch = pa.record_batch(
        line_columns | {"seeds": [row.tobytes() for row in seed_records]}
    )
    actual = []
    for pass_index in range(3):
        packed = pa.Table.from_batches(
            pack_seed_records([batch[:400], batch[400:]], pass_index, 5)
        )
        assert len(packed) == 2 * 5
        for unpacked in unpack_seed_records(packed.sort_by("bucket").to_batches(3)):
            assert all(
                np.array_equal(unpacked[name], line_columns[name][unpacked["id"]])
                for name in names
            )
            assert np.array_equal(
                np.lexsort((unpacked["at"], unpacked["seed"])),
                np.arange(len(unpacked["id"])),
            )
            actual += zip(unpacked["seed"], unpacked["at"], unpacked["id"])
    is_shared = np.bincount(seeds.ravel() + 9000)[seeds + 9000] > 1
    assert sorted(actual) == sorted(
        zip(seeds[is_shared], offsets[is_shared], is_shared.nonzero()[0])
    )


def test_weighted_simhash_is_exact_with_low_peak_memory():
    lengths = np.array([0, 768, 1, 767, 0, *[3] * 50, 20_000, 0])
    hashes = splitmix64(np.arange(lengths.sum()), 0)
    tracemalloc.start()
    actual = simhash.weighted_simhash(hashes, lengths, 4)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    weight_indices = np.multiply.outer(hashes, splitmix64(np.arange(16), 2) | 1) >> 52
    segments = np.split(weight_indices, np.cumsum(lengths)[:-1])
    sums = np.array(
        [simhash._WEIGHTS.reshape(-1, 16)[segment].sum(axis=0) for segment in segments]
    )
    assert np.array_equal(actual.ravel(), np.packbits(sums > 0).view(np.int64))
    assert peak_bytes < 2_000_000
