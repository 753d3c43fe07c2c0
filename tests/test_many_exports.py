"""Scalability tests for listing, reading and writing many or large export files."""

import re

from gridtide.operators import groups
from gridtide.plans.exports import refine_large_export
from gridtide.sources.named_files import write_files
from tests.support import values


def test_write_files_preserves_line_order_across_batches(spark, tmp_path):
    lines_df = spark.range(50_000).selectExpr(
        "concat(id % 2, '/a.csv') AS path",
        "concat('€', id) AS text",
        "nullif(-id, 0) AS place",
    )
    write_files(lines_df, tmp_path, "place")
    expected = "".join(f"€{n}\n" for n in [0, *range(49_998, 0, -2)])
    assert (tmp_path / "0" / "a.csv").read_text(encoding="utf-8") == expected


def test_large_export_is_sorted_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    lines = [f"{2999 - n}-01-01;{n}" for n in range(900)]
    (tmp_path / "a.csv").write_text("\n\n".join(["Date;Price", *lines]))
    monkeypatch.setattr(groups, "_MAX_TASK_ROWS", 100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        refined_df = refine_large_export(spark, tmp_path / "a.csv", tmp_path / "out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert values(refined_df.orderBy("position"), "line_no") == list(range(900, 0, -1))
    part_files = sorted((tmp_path / "out" / "refined_a.csv").glob("part-*"))
    lines_per_file = [path.read_text().splitlines()[1:] for path in part_files]
    assert sum(lines_per_file, []) == [
        line.replace(";", ",") for line in reversed(lines)
    ]
    assert max(map(len, lines_per_file)) <= 150
