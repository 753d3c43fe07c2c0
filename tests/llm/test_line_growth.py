"""Test that common phrases and shared passages cause no quadratic pair growth or missed matches."""

import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtide.llm import line_dedup, line_pairs
from gridtide.llm.edit_bands import within_edit_distance
from gridtide.llm.line_dedup import (
    edit_distance,
    normalised_lines,
    remove_duplicate_lines,
)
from tests.llm.corpus import generate_prose, roots, documents_from_texts
from tests.llm.test_line_dedup import levenshtein, add_typos
from tests.support import values


@pytest.fixture
def verified_pairs(monkeypatch) -> list[int]:
    """Record how many candidate pairs each verification call joins to the line text."""
    counts = []
    original_verified = line_dedup._verified

    def count_and_verify(pairs, *args):
        counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    return counts


def generate_normalised_line(seed: int, n_words: int) -> str:
    return normalised_lines(generate_prose(seed, n_words).encode())[0].decode()


def assert_same_as_all_pairs(spark, lines: list[str]) -> int:
    """Assert that deduplication matches brute force and return the number of removed lines."""
    text = "\n".join(lines)
    lines = [line.decode() for line in normalised_lines(text.encode())]
    pairs = np.array(list(combinations(range(len(lines)), 2)))
    text_pairs = [sorted((lines[a], lines[b]), key=len) for a, b in pairs]
    edges = pairs[
        within_edit_distance(
            text_pairs, np.array([len(longer) // 5 for _, longer in text_pairs])
        )
    ]
    root_by_line = roots(range(len(lines)), edges.tolist())
    expected = sorted(n for n, root in root_by_line.items() if n != root)
    assert values(
        remove_duplicate_lines(documents_from_texts(spark, text)), "removed_lines"
    ) == [expected]
    return len(expected)


def make_lines_with_shared_passage() -> list[str]:
    # Synthetic lines share one passage, with unique prefixes sized to straddle the similarity threshold.
    passage = generate_normalised_line(0, 40)
    return [
        f"{generate_normalised_line(n, 10 + n % 16)} {passage}" for n in range(1, 241)
    ]


def test_shared_passage_does_not_cause_quadratic_pair_growth(spark, verified_pairs):
    lines = make_lines_with_shared_passage()
    assert 20 < assert_same_as_all_pairs(spark, lines) < len(lines) - 20
    assert sum(verified_pairs) < 10 * len(lines)


def test_no_matches_are_lost_across_blocks_or_passes(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "crowd_links", partial(line_dedup.crowd_links, block_lines=20)
    )
    monkeypatch.setattr(line_pairs, "_SMALL_SHUFFLE_BYTES", 0)
    # Synthetic lines, each with a corrupted copy.
    rng = random.Random(0)
    unrelated_lines = [generate_normalised_line(n, 50) for n in range(1000, 1020)]
    copies = [add_typos(line, 15, rng) for line in unrelated_lines]
    assert (
        assert_same_as_all_pairs(
            spark, make_lines_with_shared_passage() + unrelated_lines + copies
        )
        > 40
    )


def test_common_words_do_not_cause_quadratic_pair_growth(spark, verified_pairs):
    # Synthetic lines from a small vocabulary, a few of them with a corrupted copy.
    rng = random.Random(0)
    vocabulary = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäß", k=9)) for _ in range(150)
    ]
    lines = [" ".join(rng.sample(vocabulary, 7)) for _ in range(500)]
    lines += [add_typos(line, 4, rng) for line in lines[:20]]
    assert assert_same_as_all_pairs(spark, lines) == 20
    assert sum(verified_pairs) < len(lines)


@settings(max_examples=300, deadline=None)
@given(st.text("abc é語𝔬", max_size=50), st.text("abd é語𝔬", max_size=50))
def test_parity_sketch_distance_is_a_lower_bound_on_edit_distance(left, right):
    packed = line_pairs.parity_sketches([left, right]).to_pylist()
    left_bits, right_bits = (
        "".join(f"{byte:08b}" for byte in sketch) for sketch in packed
    )
    assert edit_distance(
        left_bits[: len(left)], right_bits[: len(right)]
    ) <= levenshtein(left, right)


@settings(max_examples=300, deadline=None)
@given(*[st.text("abé", max_size=25)] * 4)
def test_verification_is_exact_with_common_prefix_and_suffix(
    prefix, left_middle, right_middle, suffix
):
    left = prefix + left_middle + suffix
    right = prefix + right_middle + suffix
    expected = 5 * levenshtein(left, right) <= max(len(left), len(right))
    assert line_dedup._verify_pairs([left], [right], 0.8, 60).tolist() == [expected]
