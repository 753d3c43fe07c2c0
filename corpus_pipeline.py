"""Pipeline that turns raw documents into shuffled training shards.

Each stage in `STAGES` takes the session, the previous stage's output, and the data directory.
All but the last preserve their input columns, regardless of column names. Texts are never
truncated, and empty input produces empty output. Each stage documents how it handles null, empty
and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.names import quoted
from gridtide.llm.decontamination import drop_contaminated
from gridtide.llm.expressions import WORD_PATTERN, count_matches, text
from gridtide.llm.mixing import cycled_weights, plan_mix, repeat_rows
from gridtide.llm.near_duplicates import drop_near_duplicates
from gridtide.llm.quality_rules import keep_clean_documents
from gridtide.llm.queries import N_SHARDS, WEIGHT_CYCLE, read_documents, read_table
from gridtide.llm.sharding import assign_shards
from gridtide.llm.tables import materialize


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, empty or fail the quality rules.

    Duplicate rows are kept or dropped together. ``n_chars`` is recomputed if present.
    """
    clean_docs = keep_clean_documents(docs)
    if "n_chars" not in docs.columns:
        return clean_docs
    return clean_docs.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. All texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that each source, including the null source, has its target share of words.

    Upsampled copies keep their ``doc_id``. Rows with no words are dropped.
    """
    sized_docs = docs.select(
        "source",
        count_matches(text(), WORD_PATTERN).alias("size"),
        F.struct(*map(quoted, docs.columns)).alias("document"),
    )
    return repeat_rows(plan_mix(sized_docs, cycled_weights(docs, WEIGHT_CYCLE))).select(
        "document.*"
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", clean_lines),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
