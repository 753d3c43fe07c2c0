"""Test the quality rules against reference counts and the classifier on held-out data."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtide.llm.quality_classifier import (
    STATISTICS,
    QualityModel,
    classify_quality,
    fit_quality_model,
    fit_isotonic,
)
from gridtide.llm.quality_rules import (
    METRIC_COLUMNS,
    REMOVED_LINE_COLUMNS,
    apply_quality_rules,
)
from gridtide.llm.queries import quality_rule_report, quality_score_report, read_table
from tests.llm.corpus import (
    ALL_ROWS,
    make_documents,
    generate_prose,
    documents_from_texts,
    words,
)
from tests.support import to_pandas, get_physical_plan, table, values


def measures(text: str | None) -> list[int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return [
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "b\n", "é#\t", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    result_df = apply_quality_rules(
        documents_from_texts(spark, *texts, *[text for _, text, _ in ALL_ROWS])
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    for row in result_df.collect():
        assert [row[name] for name in METRIC_COLUMNS] == measures(row.text)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.lost_share <= 0.5)


def test_removes_boilerplate_and_rejects_documents_with_excessive_loss(spark):
    # A synthetic web page.
    boilerplate = "Home | News | About us\n» Sign in\nWe use cookies.\nBUY!! NOW$$$ here.\nno full stop"
    policy_mention = f"{generate_prose(0, 60)} The privacy policy came up too."
    long_text = f"{policy_mention}\n\n「そうです。」\nЭто menu дня."
    short_text = generate_prose(1, 10)
    docs = documents_from_texts(
        spark, f"{boilerplate}\n{long_text}", f"{short_text}\n{boilerplate}", short_text
    )
    cleaned, rejected, unchanged = apply_quality_rules(docs).orderBy("doc_id").collect()
    assert [cleaned[name] for name in REMOVED_LINE_COLUMNS] == [2, 1, 2]
    assert (cleaned.kept, cleaned.clean_text) == (True, long_text)
    assert (rejected.kept, rejected.base_failed, rejected.clean_text) == (
        False,
        False,
        short_text,
    )
    assert (unchanged.kept, unchanged.lost_share, unchanged.clean_text) == (
        True,
        0,
        short_text,
    )


def test_quality_rules_agree_with_labels(spark, medium_data):
    labels = read_table(spark, medium_data, "labels")
    report_pdf = to_pandas(
        quality_rule_report(spark, medium_data).join(labels, "doc_id")
    )
    assert report_pdf.query("quality == 1 and not base_failed")["kept"].mean() > 0.99
    assert report_pdf.query("quality == 0")["kept"].mean() < 0.05


def test_classifier_is_accurate_on_held_out_documents(spark, medium_data):
    labels = read_table(spark, medium_data, "labels")
    report_pdf = to_pandas(
        quality_score_report(spark, medium_data).join(labels, "doc_id", "left")
    )
    assert list(report_pdf["held_out"]) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in report_pdf["doc_id"]
    ]
    assert report_pdf["score"].between(0, 1).all()
    assert (report_pdf["predicted"] == (report_pdf["score"] >= 0.3)).all()
    held_out_pdf = report_pdf.query("held_out").dropna(subset="quality")
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).mean() > 0.97
    assert ((held_out_pdf["score"] - held_out_pdf["quality"]) ** 2).mean() < 0.02


def test_distributed_fit_matches_direct_ridge_on_circular_boundary(spark, tmp_path):
    points = np.zeros((3000, len(STATISTICS)))
    points[:, :2] = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (np.hypot(*points.T[:2]) < 1.2).astype(float)
    rows = [*zip(points.tolist(), labels)]
    schema = "statistics ARRAY<DOUBLE>, label DOUBLE"
    model = fit_quality_model(table(spark, schema, *rows[:2000]).repartition(5))

    fourier_features = (
        np.cos(points[:2000] @ model.frequencies + model.phases) * (2 / 256) ** 0.5
    )
    design_matrix = np.vstack(
        [
            np.column_stack([fourier_features, np.ones(2000)]),
            np.eye(256, 257) * 0.1**0.5,
        ]
    )
    expected_weights, *_ = np.linalg.lstsq(
        design_matrix, np.append(labels[:2000], np.zeros(256))
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-3)

    model.save(spark, tmp_path / "model.json")
    score_col = QualityModel.load(spark, tmp_path / "model.json").score(
        F.col("statistics")
    )
    scores = np.array(values(table(spark, schema, *rows[2000:]), score_col))
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.95


def test_isotonic_regression_pools_violators_by_weight():
    scores, probabilities = fit_isotonic(
        *np.array([[1, 2, 3, 4], [0, 0.8, 0.4, 1], [5, 1, 3, 2]])
    )
    assert (scores.tolist(), probabilities.tolist()) == (
        [1, 2.75, 4],
        pytest.approx([0, 0.5, 1]),
    )


@pytest.mark.parametrize(
    "labels, expected",
    [([], 0.5), ([(4, 1), (4, 1), (6, None), (None, 0), (99, 0)], 1.0)],
)
def test_too_few_labels_give_a_constant_score(spark, labels, expected):
    scored_df = classify_quality(
        make_documents(spark), table(spark, "doc_id LONG, label INT", *labels)
    )
    assert values(scored_df, "score") == [expected] * len(ALL_ROWS)
