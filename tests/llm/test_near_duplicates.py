"""Test SimHash fingerprints, Hamming distance search and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from gridtide.llm.ball_hashing import links_within
from gridtide.llm.components import connected_components, build_local_forest
from gridtide.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from gridtide.llm.pigeonhole import find_close_pairs
from gridtide.llm.queries import near_duplicate_report
from tests.llm.corpus import (
    ALL_ROWS,
    ROWS,
    as_multiset,
    make_documents,
    lower_ascii,
    roots,
    words,
)
from tests.support import table


def simhash(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def make_clustered_fingerprints() -> list[int]:
    """Generate sparse chains, one dense cluster, and many fingerprints with identical low bits."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    fingerprints += [rng.getrandbits(40) << 24 for _ in range(60)]
    for base in [None] * 250 + [fingerprints[0]] * 150:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append((base or rng.choice(fingerprints)) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize(
    "max_distance, limit", [(0, 10**6), (1, 10**6), (3, 10**6), (4, 10**6), (4, 20_000)]
)
def test_ball_hashing_components_match_brute_force(spark, max_distance, limit):
    fingerprints = make_clustered_fingerprints()
    edges = links_within(
        table(spark, "fingerprint LONG", *fingerprints), max_distance, limit
    )
    assert roots(fingerprints, edges.collect()) == roots(
        fingerprints, brute_force_close_pairs(fingerprints, max_distance)
    )


@pytest.mark.parametrize("limit", [2048, 25])
def test_pigeonhole_search_finds_all_close_pairs(spark, limit):
    fingerprints = make_clustered_fingerprints()
    df = table(spark, "id LONG, fingerprint LONG", *zip(fingerprints, fingerprints))
    all_pairs, forest = (
        as_multiset(
            find_close_pairs(df, 3, spanning=spanning, max_bucket_rows=limit).select(
                "a", "b"
            )
        )
        for spanning in (False, True)
    )
    assert all_pairs == as_multiset(brute_force_close_pairs(fingerprints, 3))
    assert forest < all_pairs
    assert roots(fingerprints, forest) == roots(fingerprints, all_pairs)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_local_forest_spans_its_components(edges):
    forest = build_local_forest(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = roots(range(-20, 21), edges)
    assert dict(zip(forest.nodes, forest.roots)) == {
        n: r for n, r in expected.items() if n != r
    }
    assert len(forest.spanning) == len(forest.nodes)
    assert (
        roots(range(-20, 21), [edges[index] for index in forest.spanning]) == expected
    )


def test_connected_components_merge_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 1000)
    edges = [
        *zip(nodes[:300], nodes[1:301]),
        *[(nodes[400], leaf) for leaf in nodes[400:800]],
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = connected_components(table(spark, "a LONG, b LONG", *edges)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert as_multiset(actual) == as_multiset(
        pair for pair in roots(nodes, edges).items() if pair[0] != pair[1]
    )


def test_documents_get_the_smallest_id_of_their_group(spark):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text, _ in ALL_ROWS]
    distinct = {fingerprint for _, fingerprint in doc_fingerprints}
    group_roots = roots(distinct, brute_force_close_pairs(distinct, 4))

    def get_min_doc_id(fingerprint):
        ids = {
            doc_id
            for doc_id, other in doc_fingerprints
            if group_roots[other] == group_roots[fingerprint]
        }
        return min(ids - {None}, default=None)

    actual = near_duplicate_groups(make_documents(spark)).collect()
    assert as_multiset(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == as_multiset(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )
    assert {group_id for doc_id, _, group_id in actual if doc_id in (4, 5, 6)} == {4}

    deduplicated = drop_near_duplicates(make_documents(spark)).collect()
    assert as_multiset(deduplicated) <= as_multiset(ALL_ROWS)
    assert as_multiset(
        (row.doc_id, group_roots[simhash(row.text)]) for row in deduplicated
    ) == as_multiset((get_min_doc_id(root), root) for root in set(group_roots.values()))


def test_report_formats_fingerprints_as_16_hex_digits(spark, odd_corpus):
    report = near_duplicate_report(spark, odd_corpus).select("doc_id", "fingerprint")
    assert as_multiset(report) == as_multiset(
        (doc_id, f"{simhash(text):016x}") for doc_id, text, _ in ROWS
    )
