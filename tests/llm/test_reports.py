"""Tests shared by all operators: empty input, column name conflicts and parity with SQL."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

from gridtide.cli import build_parser
from gridtide.definitions import has_definition
from gridtide.llm import queries
from gridtide.llm.decontamination import find_contamination
from gridtide.llm.line_dedup import remove_duplicate_lines
from gridtide.llm.mixing import cycled_weights, plan_mix
from gridtide.llm.near_duplicates import near_duplicate_groups
from gridtide.llm.pii import find_personal_data
from gridtide.llm.quality_classifier import classify_quality
from gridtide.llm.quality_rules import apply_quality_rules
from gridtide.llm.sharding import assign_shards
from gridtide.llm.substring_dedup import remove_repeated_passages
from gridtide.llm.token_counts import count_tokens
from tests.llm.corpus import (
    ALL_ROWS,
    CONFLICTING_COLUMNS,
    ROWS,
    as_multiset,
    make_documents,
    words,
)
from tests.support import (
    assert_same_rows,
    assert_scalable,
    run_sql_definition,
    to_pandas,
    run_selected_concurrently,
)

REPORTS = queries.get_all_reports()
OPERATORS = {
    "near_duplicates": near_duplicate_groups,
    "personal_data": find_personal_data,
    "tokens": lambda docs: count_tokens(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.DEFAULT_TOKENIZER)
    ),
    "classifier": lambda docs: classify_quality(
        docs, docs.selectExpr("doc_id", "1 AS label")
    ),
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("1 AS item_id", "text")
    ),
    "lines": remove_duplicate_lines,
    "shards": lambda docs: assign_shards(docs, 100),
    "passages": remove_repeated_passages,
    "rules": apply_quality_rules,
    "mix": lambda docs: plan_mix(
        docs.withColumn("size", F.lit(3)), cycled_weights(docs, [1])
    ),
}


@pytest.fixture(scope="module")
def empty_reports(request, spark, empty_corpus):
    def run_report(name):
        arguments = vars(build_parser(REPORTS).parse_args([name, empty_corpus]))
        report = arguments.pop("job")
        _ = arguments.pop("result")
        return report(spark, **arguments).collect()

    return run_selected_concurrently(request, run_report)


@pytest.fixture(scope="module")
def clashing_runs(request, spark):
    docs = make_documents(spark).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(b"mine"))
    )
    return run_selected_concurrently(request, lambda name: OPERATORS[name](docs))


@pytest.mark.parametrize("name", REPORTS)
def test_empty_corpus_returns_no_rows(empty_reports, name):
    assert empty_reports[name].result() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_or_replaced(clashing_runs, name):
    result = clashing_runs[name].result()
    assert_scalable(result)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    passthrough_columns = [
        column for column, dtype in result.dtypes if dtype == "binary"
    ]
    rows = result.collect()
    assert as_multiset([row.doc_id] for row in rows) == as_multiset(
        row[:1] for row in ALL_ROWS
    )
    assert all(row[column] == b"mine" for row in rows for column in passthrough_columns)


@pytest.mark.parametrize("data", ["small_data", "odd_corpus"])
@pytest.mark.parametrize("name", sorted(filter(has_definition, REPORTS)))
def test_reports_match_sql_definitions(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(REPORTS[name](spark, data_dir), run_sql_definition(data_dir, name))


def test_shard_report_measures_size_in_bytes(spark, odd_corpus):
    report = queries.shard_report(spark, odd_corpus).drop("shard", "slot")
    encoded = {doc_id: (text or "").encode() for doc_id, text, _ in ROWS}
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw), "rows", None)
        for doc_id, raw in encoded.items()
    ]
    assert as_multiset(report) == as_multiset(expected)


def test_mix_report_counts_words(spark, odd_corpus):
    report = to_pandas(queries.source_mix_report(spark, odd_corpus)).set_index("doc_id")
    assert report["size"].to_dict() == {
        doc_id: len(words(text)) for doc_id, text, _ in ROWS
    }
    assert (report["taken"] <= 3 * report["size"]).all()
    for _, source in report.groupby("source", dropna=False):
        assert (
            abs(source["taken"].sum() - source["target"].max())
            <= source["size"].max() / 2
        )
