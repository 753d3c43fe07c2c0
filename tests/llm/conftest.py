"""Fixtures that write the synthetic corpus and empty tables to Parquet directories."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import PASSAGE, ROWS, SCHEMA
from tests.support import table

TABLES = {
    "documents": (SCHEMA, ROWS),
    "benchmark": (
        "item_id LONG, text STRING",
        [
            (9, PASSAGE[:150]),
            (10, PASSAGE[100:300]),
            (11, "word!"),
            (12, None),
            (13, "?"),
        ],
    ),
    "labels": (
        "doc_id LONG, quality INT",
        [(4, 1), (6, 1), (10, 0), (11, 0), (12, None), (99, 1)],
    ),
}


def write_folder(spark, output_dir, n_rows=None) -> str:
    for name, (schema, rows) in TABLES.items():
        pq.write_table(
            table(spark, schema, *rows[:n_rows]).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_folder(spark, tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_folder(spark, tmp_path_factory.mktemp("no_corpus"), 0)
