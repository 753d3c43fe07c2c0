"""Test seed-and-extend deduplication against a brute-force comparison of all windows."""

import random

import pytest

from gridtide.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import ALL_ROWS, as_multiset, make_documents, words


@pytest.mark.parametrize(
    "width, tuning",
    [
        (13, {}),
        (13, {"anchor_words": 3, "max_paired_contexts": 1000}),
        (5, {"anchor_words": 9}),
    ],
)
def test_removes_exactly_the_ngrams_seen_in_earlier_documents(spark, width, tuning):
    # A two-word vocabulary produces high-frequency anchors and every kind of match boundary.
    rng = random.Random(0)
    rows = ALL_ROWS + [
        (100 + n, " ".join(rng.choices("ab", k=n)), "web") for n in range(70)
    ]

    def get_ngrams(text):
        tokens = words(text)
        return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]

    first_doc_ids = {}
    for doc_id, text, _ in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        first_doc_ids = dict.fromkeys(get_ngrams(text), doc_id) | first_doc_ids

    result = remove_repeated_passages(
        make_documents(spark, rows), min_words=width, **tuning
    ).collect()
    assert as_multiset(row[:3] for row in result) == as_multiset(rows)
    for row in result:
        ngrams = [] if row.doc_id is None else get_ngrams(row.text)
        starts = [
            i for i, ngram in enumerate(ngrams) if first_doc_ids[ngram] < row.doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        assert [i for span in row.repeats for i in range(*span)] == sorted(removed)
        assert not any(span.end in removed for span in row.repeats)
        assert words(row.kept_text) == [
            w for i, w in enumerate(words(row.text)) if i not in removed
        ]
        assert removed or row.kept_text == row.text
