"""Remove passages duplicated from an earlier document, using seed-and-extend matching.

*Seed.* Winnowing (Schleimer et al., SIGMOD 2003) selects an anchor for every window of the
threshold length: its word n-gram with the smallest hash. Identical windows have the same anchor,
and neighbouring windows usually share one, so joining documents on anchors misses no repeat and
shuffles only a fraction of the positions.

*Extend.* For each shared anchor, extract its context: the words of all the windows that selected
it. Identical contexts are deduplicated, which handles exact copies. The distinct contexts of an
anchor are then compared word by word, to the left and right of it. If an anchor has too many
contexts for pairwise comparison, they are matched by grouping on each threshold-length n-gram.

*Merge.* Matches of at least the threshold length overlap along a longer repeat, and are merged
into maximal spans. Hashes only generate candidates; matches are verified against the words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridtide.llm.batches import iter_text_bytes, pieces, run_start_mask, splitmix64
from gridtide.llm.expressions import (
    WORD_PATTERN,
    between,
    let,
    extract_matches,
    text,
    word_ngrams,
)
from gridtide.llm.tables import (
    DOCUMENT_KEY,
    materialize,
    stored_step,
    text_hash,
    join_on_document_key,
)
from gridtide.operators.cleaning import evaluate_once

MIN_WORDS = 13
ANCHOR_WORDS = 6
MAX_PAIRED_CONTEXTS = 8

# A context is keyed by its anchor and the hash of its words; ``lead`` words precede the anchor.
_CONTEXT_KEY = ("anchor", "context_id")
_OCCURRENCE_SCHEMA = (
    "doc_id LONG, version LONG, start INT, anchor LONG, lead INT, context STRING"
)
_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class _Winnowing:
    """Selects an anchor of ``anchor_words`` words in every window of ``min_words`` words."""

    min_words: int
    anchor_words: int

    def anchors(self, words: list[bytes]) -> np.ndarray:
        """Return a four-row array of each anchor's hash, position, context start and context end."""
        if len(words) < self.min_words:
            return np.empty((4, 0), np.int64)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        multipliers = splitmix64(np.arange(self.anchor_words), 1) | 1
        ngram_hashes = np.correlate(word_hashes, multipliers).view(np.int64)
        windows = sliding_window_view(
            ngram_hashes, self.min_words - self.anchor_words + 1
        )
        positions = windows.argmin(axis=1) + np.arange(len(windows))
        starts = np.flatnonzero(run_start_mask(positions))
        ends = np.append(starts[1:], len(positions)) + self.min_words - 1
        return np.array(
            [ngram_hashes[positions[starts]], positions[starts], starts, ends]
        )


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    max_paired_contexts: int = MAX_PAIRED_CONTEXTS,
) -> DataFrame:
    """Add ``repeats`` and ``kept_text`` to every row.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in an input
    document with a smaller ``doc_id``. ``repeats`` holds the maximal spans of such words, with a
    zero-based ``start`` and an exclusive ``end``. ``kept_text`` holds the remaining words, each with
    its trailing whitespace. ``anchor_words`` and ``max_paired_contexts`` only affect performance:
    longer anchors are more numerous, but match by chance less often.

    Null, empty and short texts are unchanged, as are repeats within a single text. Rows with the
    same id are not deduplicated against each other, and identical rows get identical results. Rows
    with a null id are unchanged and never matched against. Empty input gives empty output. Texts
    are never truncated. Existing columns with the output names are replaced.
    """
    winnowing = _Winnowing(min_words, min(anchor_words, min_words))
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text().alias("text")
    )
    repeats = _find_maximal_repeats(texts, winnowing, max_paired_contexts)
    repeats = repeats.withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    spans = F.col("repeats")

    def remove_spans(words: Column) -> Column:
        kept_segments = between(
            spans["start"],
            spans["end"],
            F.size(words),
            lambda start, length: F.slice(words, start, length),
        )
        return F.array_join(F.flatten(kept_segments), "")

    kept_text = F.when(
        spans.isNotNull(),
        let(extract_matches(text(), WORD_PATTERN + r"\s*"), remove_spans),
    )
    return join_on_document_key(docs, repeats).withColumns(
        {
            "repeats": F.coalesce(spans, F.array()),
            "kept_text": kept_text.otherwise(F.col("text")),
        }
    )


@stored_step
def _find_maximal_repeats(
    texts: DataFrame, winnowing: _Winnowing, max_paired: int
) -> DataFrame:
    occurrences = _find_seed_occurrences(texts, winnowing)
    matches = _extend_matches(occurrences, winnowing.min_words, max_paired)
    repeated_spans = (
        occurrences.join(matches, list(_CONTEXT_KEY))
        .filter("source_doc < doc_id")
        .selectExpr(*DOCUMENT_KEY, "start + first AS start", "start + beyond AS end")
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chained_spans = repeated_spans.withColumn(
        "opens", F.col("start") > prev_max_end
    ).withColumn("chain", F.count_if("opens").over(doc_window))
    return (
        chained_spans.groupBy(*DOCUMENT_KEY, "chain")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "repeat"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("repeat")).alias("repeats"))
    )


@stored_step
def _find_shared_anchors(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return each document's ``seeds``: its anchors that also occur in another document."""

    @F.arrow_udf("ARRAY<LONG>")
    def distinct_anchors(batch: pa.Array) -> pa.Array:
        doc_anchors = [
            np.sort(winnowing.anchors(content.split())[0])
            for content in iter_text_bytes(batch)
        ]
        return pa.array(
            [hashes[run_start_mask(hashes)] for hashes in doc_anchors],
            pa.list_(pa.int64()),
        )

    anchors = materialize(
        texts.select("doc_id", F.explode(distinct_anchors("text")).alias("anchor"))
    )
    shared_anchors = materialize(
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    seeds = anchors.join(shared_anchors, "anchor", "semi")
    return seeds.groupBy("doc_id").agg(F.collect_set("anchor").alias("seeds"))


@stored_step
def _find_seed_occurrences(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return every occurrence of a shared anchor, with its context."""

    def extract_contexts(batch: pa.RecordBatch) -> pa.RecordBatch:
        seed_anchors, contexts = [], []
        for content, seeds in zip(iter_text_bytes(batch["text"]), batch["seeds"]):
            words = content.split()
            anchors = winnowing.anchors(words)
            sorted_seeds = np.sort(seeds.values.to_numpy())
            candidates = sorted_seeds.take(
                np.searchsorted(sorted_seeds, anchors[0]), mode="clip"
            )
            seed_anchors.append(anchors[:, candidates == anchors[0]])
            contexts += [
                b" ".join(words[start:end])
                for start, end in seed_anchors[-1][2:].T.tolist()
            ]
        row_indices = np.repeat(
            np.arange(len(batch)),
            [doc_anchors.shape[1] for doc_anchors in seed_anchors],
        )
        anchor, position, start, _ = np.concatenate(seed_anchors, axis=1)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "version": batch["version"].take(row_indices),
                "start": start.astype(np.int32),
                "anchor": anchor,
                "lead": (position - start).astype(np.int32),
                "context": pa.array(contexts, pa.string()),
            }
        )

    def extract_partition_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in pieces(batch["text"], _BYTES_PER_BATCH):
                yield extract_contexts(batch[row_slice])

    texts_with_seeds = texts.join(
        _find_shared_anchors(texts, winnowing), "doc_id"
    ).select("*", text_hash())
    occurrences = texts_with_seeds.mapInArrow(
        extract_partition_contexts, _OCCURRENCE_SCHEMA
    )
    return occurrences.withColumn("context_id", F.xxhash64("context"))


@stored_step
def _extend_matches(
    occurrences: DataFrame, min_words: int, max_paired: int
) -> DataFrame:
    """Return the word ranges ``[first, beyond)`` of each context that also occur in ``source_doc``."""
    contexts = materialize(
        occurrences.groupBy(*_CONTEXT_KEY, "lead", "context").agg(
            F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
        )
    )
    context_counts = materialize(contexts.groupBy("anchor").count().filter("count > 1"))
    candidate_contexts = materialize(contexts.join(context_counts, "anchor"))
    is_frequent = F.col("count") > max_paired
    full_matches = contexts.filter("first_doc < last_doc").selectExpr(
        *_CONTEXT_KEY,
        "0 AS first",
        "size(split(context, ' ')) AS beyond",
        "first_doc AS source_doc",
    )
    pairwise_matches = _extend_pairs(candidate_contexts.filter(~is_frequent), min_words)
    ngram_matches = _extend_frequent_anchors(
        candidate_contexts.filter(is_frequent), min_words
    )
    return full_matches.unionByName(pairwise_matches).unionByName(ngram_matches)


def _extend_pairs(contexts: DataFrame, min_words: int) -> DataFrame:
    """Compare each anchor's contexts pairwise, extending matches to the left and right."""

    def split_at_anchor(context_col: str, lead_col: str) -> tuple[Column, Column]:
        words = F.split(context_col, " ")
        reversed_prefix = F.reverse(F.slice(words, 1, F.col(lead_col)))
        return reversed_prefix, F.slice(words, F.col(lead_col) + 1, min_words)

    def common_prefix_length(words: Column, source_words: Column) -> Column:
        is_equal = F.zip_with(words, source_words, lambda x, y: x.eqNullSafe(y))
        return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1

    sources = contexts.selectExpr(
        "anchor", "context AS source", "lead AS source_lead", "first_doc AS source_doc"
    )
    pairs = contexts.join(sources, "anchor").filter(
        "source_doc < last_doc AND source != context"
    )
    left, right = map(
        common_prefix_length,
        split_at_anchor("context", "lead"),
        split_at_anchor("source", "source_lead"),
    )
    return (
        pairs.select("*", evaluate_once({"n_left": left, "n_right": right}))
        .filter(F.col("n_left") + F.col("n_right") >= min_words)
        .selectExpr(
            *_CONTEXT_KEY,
            "lead - n_left AS first",
            "lead + n_right AS beyond",
            "source_doc",
        )
    )


def _extend_frequent_anchors(contexts: DataFrame, min_words: int) -> DataFrame:
    """Explode contexts into n-grams of ``min_words`` words and find each one's earliest document."""
    ngrams = let(F.split("context", " "), lambda words: word_ngrams(words, min_words))
    exploded_ngrams = F.posexplode(ngrams).alias("first", "reach")
    context_ngrams = contexts.select(
        *_CONTEXT_KEY, "first_doc", "last_doc", exploded_ngrams
    )
    ngram_sources = context_ngrams.groupBy("reach").agg(
        F.min("first_doc").alias("source_doc"), F.count("*").alias("n_contexts")
    )
    return (
        context_ngrams.join(
            materialize(ngram_sources.filter("n_contexts > 1")), "reach"
        )
        .filter("source_doc < last_doc")
        .selectExpr(
            *_CONTEXT_KEY, "first", f"first + {min_words} AS beyond", "source_doc"
        )
    )
