"""Test PII detection and redaction. All addresses, numbers, names and keys here are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtide.llm.pii import find_personal_data, redact_spans
from gridtide.llm.queries import personal_data_report, read_documents
from gridtide.llm.weak_supervision import BASE_RATE, estimate_accuracies, fit_classifier
from tests.llm.corpus import ALL_ROWS, documents_from_texts
from tests.support import get_physical_plan

KEY = "0f3a9c5d7e1b2a4c6d8e0f1a3b5c7d9e2f4a6b8c"
REDACTIONS = {
    "Write to ann@example.org or 10.0.0.1!": "Write to [EMAIL] or [IP]!",
    "😀 Contact John Smith, or Dr. Zorb Quux.": "😀 Contact [NAME], or Dr. [NAME].",
    f'token = "{KEY}"': 'token = "[SECRET]"',
    "Call (212) 555-0147 or +1 (212) 555-0148.": "Call [LOCAL_PHONE] or [PHONE].",
    "My SSN is 219-09-9999.": "My SSN is [NATIONAL_ID].",
    "IBAN DE89 3704 0044 0532 0130 00\nthanks": "IBAN [IBAN]\nthanks",
    "Ship it to 12 Old Mill Road today.": "Ship it to [ADDRESS] today.",
    "Account number: 5301928374.": "Account number: [ACCOUNT].",
    "4111111111111111@example.com pays": "[EMAIL] pays",
}
NON_PII_TEXTS = (
    f"Fixed in commit {KEY}.",
    "Order 4111111111111112 left Paul Smith University for New York.",
    "It uses the Apache License. The The The end.",
    "Part 000-12-3456 and code DE00 1234 5678 9012 are no accounts.",
)


def reference_spans(text: str | None) -> list[tuple]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        ]
        return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"@.+-( )_é😀\n07a",
        "a@b.c",
        "1.2.3",
        "255",
        "256",
        "0" * 10,
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(1500)]
    texts += [text for _, text, _ in ALL_ROWS] + [
        "é 1.2.3.4 a@b.c" * n for n in (256, 700)
    ]
    pii_df = find_personal_data(documents_from_texts(spark, *texts))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(pii_df))
    for row in pii_df.collect():
        assert [span[:3] for span in row.spans if span.is_base] == reference_spans(
            row.text
        )


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1 " * 100_000,
        "7" * 200_000,
        "x" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    pii_df = find_personal_data(documents_from_texts(spark, *texts)).select(
        "doc_id", "spans.kind"
    )
    assert dict(pii_df.collect()) == {0: [], 1: [], 2: [], 3: ["email"]}


def test_redacts_pii_and_leaves_other_text_unchanged(spark):
    pii_df = find_personal_data(
        documents_from_texts(spark, *REDACTIONS, *NON_PII_TEXTS, None)
    )
    redacted = dict(
        pii_df.select("text", redact_spans(F.col("text"), F.col("spans"))).collect()
    )
    assert redacted == REDACTIONS | {text: text for text in (*NON_PII_TEXTS, None)}


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random(100_000) < BASE_RATE, 1, -1)[:, None]
    votes = np.where(rng.random((100_000, 4)) < accuracies, true_labels, -true_labels)
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    estimated, _ = estimate_accuracies(votes, counts, np.zeros(len(votes), bool))
    assert estimated == pytest.approx(accuracies, abs=0.015)


def test_classifier_generalises_from_confident_to_ambiguous_rows():
    features = np.array([[1, 1, 1], [-1, 0, 1], [0, 1, 1], [0, 0, 1]], float)
    probabilities = np.array([0.9, 0.1, 0.5, 0.5])
    counts = np.array([500, 500, 10, 10])
    weights = fit_classifier(
        features, probabilities, counts, prior=np.array([2.2, 0, 0])
    )
    assert (features @ weights > 0).tolist() == [True, False, True, False]


def test_report_hashes_base_spans_and_adds_only_secrets(spark, small_data):
    report = personal_data_report(spark, small_data)
    for row in report.join(read_documents(spark, small_data), "doc_id").collect():
        base_spans = reference_spans(row.text)
        secret_spans = [
            ("secret", *match.span())
            for match in re.finditer("(?i)[0-9a-f]{40}", row.text)
        ]
        formatted_spans = [
            ":".join(map(str, span)) for span in base_spans + secret_spans
        ]
        assert row.spans == ",".join(formatted_spans)
        assert (
            row.base_sha256
            == sha256(",".join(formatted_spans[: len(base_spans)]).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
