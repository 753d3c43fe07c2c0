"""Per-document reports that run each operator on the ``documents`` table of a data directory.

Reports contain counts and hashes rather than text, so runs are cheap to store and compare.
"""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.llm.decontamination import find_contamination
from gridtide.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    extract_matches,
    text,
    total,
)
from gridtide.llm.line_dedup import remove_duplicate_lines
from gridtide.llm.mixing import cycled_weights, plan_mix
from gridtide.llm.near_duplicates import near_duplicate_groups
from gridtide.llm.pii import find_personal_data
from gridtide.llm.pii_kinds import BASE_PII_KINDS
from gridtide.llm.quality_classifier import classify_quality
from gridtide.llm.quality_rules import RESULT_COLUMNS, apply_quality_rules
from gridtide.llm.sharding import assign_shards
from gridtide.llm.substring_dedup import remove_repeated_passages
from gridtide.llm.token_counts import count_tokens
from gridtide.sources.catalog import repartition_single_file, table_path

N_SHARDS = 8
WEIGHT_CYCLE = (1, 2, 3)
DEFAULT_TOKENIZER = "piece_bpe_32k.model"

_HOLD_OUT_ONE_IN = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning across all cores if it is a single unsplittable file."""
    path = table_path(data_dir, "documents")
    return repartition_single_file(spark.read.parquet(path), path, "doc_id")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's base PII spans, and list all its spans."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *[span[field] for field in fields])
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_PII_KINDS],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_count_report(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Count each document's tokens with a unigram vocabulary, alongside the model's own count.

    The default model is `DEFAULT_TOKENIZER` in the directory set by ``TOKENIZER_DIR``.
    """
    if model_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give a model path, or set TOKENIZER_DIR")
        model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    n_bytes = F.octet_length(text()).cast("long").alias("n_bytes")
    token_counts = count_tokens(
        read_documents(spark, data_dir), model_path, checked=True
    )
    return token_counts.select("doc_id", "n_tokens", "n_model_tokens", n_bytes)


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on ``labels`` with one document in five held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % _HOLD_OUT_ONE_IN
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scores = classify_quality(read_documents(spark, data_dir), labels.filter(fold != 0))
    return scores.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "score", "predicted"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the ``benchmark`` and the items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    n_matched_words = total(
        F.transform("spans", lambda span: span["end_word"] - span["first_word"])
    )
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_matched_words > 0).alias("contaminated"),
    )


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's exact and near-duplicate lines, and hash the remaining text."""
    n_lines = F.when(text() == "", 0).otherwise(F.size(F.split("text", "\n")))
    return remove_duplicate_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("ARRAY<STRING>"), ",").alias(
            "removed_lines"
        ),
        F.sha2(F.nvl("kept_text", F.lit("")), 256).alias("kept_sha256"),
    )


def shard_report(
    spark: SparkSession, data_dir: str, *, n_shards: int = N_SHARDS
) -> DataFrame:
    """Report each document's shard and slot in a deterministic shuffle, with its size and checksum.

    The size includes a separator, and null text counts as zero bytes. Shards are balanced by row
    count (the ``rows`` strategy). Assignments are not stable when a shard is added, so
    ``grown_shard`` is null.
    """
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text()).cast("long") + 1).alias("size"),
        F.crc32(text()).alias("text_crc32"),
    )
    return assign_shards(doc_stats, n_shards).selectExpr(
        *doc_stats.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        extract_matches(F.nvl("kept_text", F.lit("")), WORD_PATTERN).alias("kept"),
        total(F.transform("repeats", lambda span: span["end"] - span["start"])).alias(
            "n_removed"
        ),
    )
    return deduplicated.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, removed line counts, and whether it is kept."""
    results = apply_quality_rules(read_documents(spark, data_dir))
    return results.select("doc_id", *RESULT_COLUMNS).drop("clean_text")


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    doc_sizes = docs.select(
        "doc_id", "source", count_matches(text(), WORD_PATTERN).alias("size")
    )
    return plan_mix(doc_sizes, cycled_weights(docs, WEIGHT_CYCLE)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def get_all_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all report functions, keyed by name."""
    reports = (
        quality_rule_report,
        quality_score_report,
        near_duplicate_report,
        duplicate_line_report,
        repeated_passage_report,
        contamination_report,
        personal_data_report,
        token_count_report,
        source_mix_report,
        shard_report,
    )
    return {report.__name__: report for report in reports}
