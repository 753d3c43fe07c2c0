"""Test the FM-index and benchmark contamination search against a brute-force scan."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtide.llm.decontamination import drop_contaminated, find_contamination
from gridtide.llm.fm_index import FmIndex
from tests.llm.corpus import (
    ALL_ROWS,
    ARTICLE,
    PASSAGE,
    as_multiset,
    make_documents,
    lower_ascii,
)
from tests.support import get_physical_plan, table

BENCHMARK_ITEMS = [
    (9, PASSAGE[:200].replace(" ", ", ").replace("k", "K")),
    (10, PASSAGE[150:400]),
    (10, "😀 漢字"),
    (11, "echo " * 12),
    (12, "echo echo"),
    (None, ARTICLE[1000:1200]),
    (13, None),
    (14, "..."),
    (15, "word " + ARTICLE[:20]),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_contamination(text: str | None) -> tuple[set[int], list[str]]:
    doc_words = words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = words(item_text)
        width = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                item_ids.add(item_id)
    return matched_positions, sorted(map(str, item_ids - {None}))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 5]), max_size=150),
    st.lists(
        st.lists(st.sampled_from([1, 1, 2, 3, 5]), min_size=1, max_size=4), max_size=6
    ),
    st.integers(1, 20),
)
def test_fm_index_finds_all_occurrences(text, phrases, sample_rate):
    padded = np.array(
        [phrase + [0] * (4 - len(phrase)) for phrase in phrases], int
    ).reshape(-1, 4)
    matches = FmIndex(np.array([*text, 0]), 6, sample_rate).find(padded)
    assert sorted(zip(*matches)) == [
        (index, offset)
        for index, phrase in enumerate(phrases)
        for offset in range(len(text))
        if text[offset : offset + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 2000}])
def test_spans_and_items_are_independent_of_shard_and_block_size(spark, sizes):
    benchmark = table(spark, "item_id LONG, text STRING", *BENCHMARK_ITEMS)
    rows = find_contamination(make_documents(spark), benchmark, **sizes).collect()
    assert as_multiset(row[:3] for row in rows) == as_multiset(ALL_ROWS)
    for row in rows:
        doc_words, (matched_positions, item_ids) = words(
            row.text
        ), reference_contamination(row.text)
        assert (row.n_words, row["items"]) == (len(doc_words), item_ids)
        assert [i for span in row.spans for i in range(*span[:2])] == sorted(
            matched_positions
        )
        assert not any(span.end_word in matched_positions for span in row.spans)
        assert words(row.clean_text) == [
            word for i, word in enumerate(doc_words) if i not in matched_positions
        ]
        assert matched_positions or row.clean_text == row.text


def test_contaminated_rows_are_dropped_without_a_shuffle(spark):
    docs = table(spark, "doc_id LONG, text STRING, source STRING", *ALL_ROWS)
    clean_df = drop_contaminated(
        docs, table(spark, "item_id LONG, text STRING", *BENCHMARK_ITEMS)
    )
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert as_multiset(clean_df) == as_multiset(
        row for row in ALL_ROWS if not reference_contamination(row[1])[0]
    )
    assert as_multiset(
        drop_contaminated(docs, table(spark, "item_id LONG, text STRING"))
    ) == as_multiset(ALL_ROWS)
