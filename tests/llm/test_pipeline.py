"""Test that each pipeline stage is applied to the output of the previous stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from gridtide.llm.tables import materialize
from tests.llm.corpus import (
    ALL_ROWS,
    CONFLICTING_COLUMNS,
    as_multiset,
    make_documents,
    generate_prose,
)
from tests.support import to_pandas, values


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, odd_corpus):
    clean_rows = [
        (100 + n, generate_prose(100 + n, 40), f"site{n % 3}") for n in range(30)
    ]
    boilerplate_row = (200, f"Home | News | Contact\n{generate_prose(200, 40)}", None)
    docs = make_documents(spark, [*ALL_ROWS, *clean_rows, boilerplate_row]).withColumn(
        "n_chars", F.lit(0).cast("long")
    )
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = outputs[name] = materialize(stage(spark, docs, odd_corpus))
    ids = {name: values(df, "doc_id") for name, df in outputs.items()}

    assert not {0, 1, 2, 3, 10} & set(ids["quality_rules"])
    cleaned = outputs["quality_rules"].where("doc_id = 200").first()
    assert (cleaned.text, cleaned.n_chars) == (
        generate_prose(200, 40),
        len(generate_prose(200, 40)),
    )
    assert sorted(n for n in ids["quality_rules"] if n in (4, 5, 6)) == [4, 4, 5, 6]
    assert [n for n in ids["near_dedup"] if n in (4, 5, 6)] == [4]
    assert -7 in ids["near_dedup"]
    assert sorted(ids["decontamination"]) == [4, 8, 12, *range(100, 130), 200]
    assert set(as_multiset(outputs["mixing"])) <= set(
        as_multiset(outputs["decontamination"])
    )
    assert ids["mixing"].count(200) == 3
    assert sorted(ids["sharding"]) == sorted(ids["mixing"])


def test_pipeline_produces_balanced_shards(spark, small_data):
    result_pdf = to_pandas(corpus_pipeline.run(spark, small_data))
    assert list(result_pdf) == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert sorted(result_pdf["slot"] * 8 + result_pdf["shard"]) == list(
        range(len(result_pdf))
    )
    assert result_pdf["doc_id"].nunique() > 100


def test_empty_corpus_produces_no_shards(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
