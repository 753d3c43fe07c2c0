"""Test source targets against hand-computed values, and that rounding is unbiased and preserves totals."""

import random

import numpy as np
import pytest

from gridtide.llm.mixing import (
    cycled_weights,
    plan_mix,
    round_pairwise,
    repeat_rows,
    compute_source_targets,
)
from tests.llm.corpus import as_multiset
from tests.support import to_pandas, table

SCHEMA = "doc_id LONG, source STRING, size LONG"


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    sizes = {"Z": 830, "a": 10, "b": 0, "￮": 60, "😀": 100, None: None}
    docs = table(spark, "source STRING, size LONG", *sizes.items())
    weights = cycled_weights(docs, (1, 2, 3))
    assert dict(weights.collect()) == dict(zip(sizes, (1, 2, 3, 1, 2, 3)))
    targets = compute_source_targets(docs, weights).select("source", "target")
    assert dict(targets.collect()) == pytest.approx(
        dict(zip(sizes, (490, 30, 0, 180, 300, 0)))
    )


def test_pairwise_rounding_preserves_probabilities_and_totals():
    sizes = np.array([1, 5, 20, 7, 3])
    probabilities = np.array([0.2, 0.5, 0.3, 0.9, 0.4])
    n_nodes = 20_000
    candidates = {
        "number": np.arange(5 * n_nodes),
        "size": np.tile(sizes, n_nodes),
        "mass": np.tile(sizes * probabilities, n_nodes),
    }
    mass = round_pairwise(candidates["number"] // 5, candidates, "test").reshape(
        n_nodes, 5
    )
    assert mass.sum(axis=1) == pytest.approx(np.full(n_nodes, sizes @ probabilities))
    assert ((mass > 0) & (mass < sizes)).sum(axis=1).max() == 1
    assert mass.mean(axis=0) / sizes == pytest.approx(probabilities, abs=0.015)


def test_mix_plan_meets_targets_and_is_deterministic_with_a_deep_tree(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "mid", "rare", "unwanted", None], [60, 20, 2, 3, 15], k=1500
    )
    rows = [(n, source, rng.randint(0, 40)) for n, source in enumerate(sources)]
    rows += [(7, "hot", 9)] * 500 + [(None, "mid", None)]
    weights = table(
        spark,
        "source STRING, weight DOUBLE",
        ("hot", 1),
        ("mid", 1),
        ("rare", 5),
        (None, 0.5),
    )
    plan_df = plan_mix(table(spark, SCHEMA, *rows), weights, fan_in=8)
    plan_pdf = to_pandas(plan_df).assign(taken=lambda pdf: pdf["copies"] * pdf["size"])
    assert plan_pdf.drop_duplicates("source")["target"].sum() == pytest.approx(
        plan_pdf["size"].sum()
    )
    for _, source_pdf in plan_pdf.query("size > 0").groupby("source", dropna=False):
        assert abs(source_pdf["taken"].sum() - source_pdf["target"].iloc[0]) <= 20
        assert (
            (
                source_pdf["copies"] - source_pdf["target"] / source_pdf["source_size"]
            ).abs()
            < 1
        ).all()
    assert set(plan_pdf.query("source == 'rare' and size > 0")["copies"]) == {3}
    assert set(plan_pdf.query("source == 'unwanted' or not size > 0")["copies"]) == {0}
    repeated = [row[:3] for row in plan_df.collect() for _ in range(row.copies)]
    assert as_multiset(repeat_rows(plan_df)) == as_multiset(repeated)

    reordered_df = table(spark, SCHEMA, *rows[::-1]).repartition(4)
    assert as_multiset(plan_mix(reordered_df, weights, fan_in=8)) == as_multiset(
        plan_df
    )
