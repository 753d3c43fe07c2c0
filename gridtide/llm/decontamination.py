"""Benchmark decontamination: detect benchmark passages in training documents.

Each task splits its documents into shards, builds a word-level FM-index for each shard and queries
it for the benchmark phrases. The corpus is never shuffled. Phrases are broadcast in size-bounded
blocks, with one pass over the corpus per block; typical benchmarks fit in a single block.
"""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.names import quoted
from gridtide.llm.batches import iter_text_bytes, pieces
from gridtide.llm.expressions import between, let, extract_matches, text, word_ngrams
from gridtide.llm.fm_index import FmIndex
from gridtide.llm.tables import unused_column_name, materialize, with_computed

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 32 << 20

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_IS_WORD_BYTE = bytes(code > 127 or chr(code).isalnum() for code in range(256))
_SEPARATORS = bytes(code for code in range(256) if not _IS_WORD_BYTE[code])
# 0xFF never occurs in valid UTF-8, so it is a safe end-of-document sentinel.
_DOCUMENT_SEPARATOR = b" \xff "

_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS_SCHEMA = f"ARRAY<STRUCT<{', '.join(f'{name} INT' for name in _SPAN_FIELDS)}>>"


class _EncodedPhrases(NamedTuple):
    """Distinct phrases encoded as rows of 1-based vocabulary indices, with their item ids."""

    vocabulary: pa.Array
    symbols: np.ndarray
    items: pa.ListArray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find benchmark matches, adding ``n_words``, ``spans``, ``items`` and ``clean_text``.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Its phrases are all n-grams of
    ``window_words`` words; a shorter item is a single phrase. Matching ignores ASCII case and
    punctuation. ``spans`` holds the maximal runs of matched words as 0-based, end-exclusive word
    and UTF-8 byte offsets. ``items`` holds the matched item ids as sorted strings. ``clean_text``
    is the text with the spans removed. ``shard_bytes`` and ``block_bytes`` limit memory use and do
    not affect the result.

    Null text has no words, in both documents and items, and yields a null ``clean_text``. Items
    with a null id are matched but omitted from ``items``. Each row is searched independently and
    in full, so duplicate rows get identical results. An empty benchmark matches nothing, and empty
    input yields empty output. Existing columns with the output names are overwritten.
    """
    spans = F.array().cast(_SPANS_SCHEMA)
    items = F.array().cast("ARRAY<STRING>")
    result_name = unused_column_name(docs, "_found")
    result = F.col(result_name)
    for index, block in enumerate(
        _broadcast_phrase_blocks(benchmark, window_words, block_bytes)
    ):
        search = _search_phrase_block(block, shard_bytes, spans)
        docs = with_computed(
            materialize(docs) if index else docs, {result_name: search}
        )
        all_items = F.sort_array(F.array_union(items, result["items"]))
        merged = {
            "n_words": result["n_words"],
            "spans": result["spans"],
            "items": all_items,
        }
        docs = docs.withColumns(merged).drop(result_name)
        spans, items = F.col("spans"), F.col("items")
    return docs.withColumn("clean_text", _remove_spans(spans))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no `find_contamination` matches, unchanged.

    This is safer than removing spans, since the text around a test question often has its answer.
    """
    packed = docs.select(
        "text", F.struct(*map(quoted, docs.drop("text").columns)).alias("rest")
    )
    clean = find_contamination(packed, benchmark, window_words=window_words).filter(
        "size(spans) = 0"
    )
    return clean.select("text", "rest.*").select(*map(quoted, docs.columns))


def _broadcast_phrase_blocks(
    benchmark: DataFrame, width: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Hash-partition the phrases into blocks of about ``block_bytes`` and broadcast each block."""
    lowered = F.translate(text(), string.ascii_uppercase, string.ascii_lowercase)
    phrase = F.explode(
        let(
            extract_matches(lowered, _WORD_PATTERN),
            lambda words: word_ngrams(words, width),
        )
    )
    phrases = benchmark.select(
        F.col("item_id").cast("string").alias("item"), phrase.alias("phrase")
    )
    phrases = materialize(phrases.filter("phrase != ''").distinct())
    total_bytes = phrases.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item", "phrase")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for index in range(n_blocks):
        block = phrases.filter(F.pmod(F.xxhash64("item", "phrase"), n_blocks) == index)
        table = (
            block.groupBy("phrase").agg(F.collect_list("item").alias("items")).toArrow()
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            tuple(_encode_phrases(table))
        )


def _encode_phrases(table: pa.Table) -> _EncodedPhrases:
    words = pc.split_pattern(table["phrase"].combine_chunks(), " ")
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    lengths = words.value_lengths().to_numpy()
    symbols = np.zeros((len(words), lengths.max(initial=0)), np.int32)
    symbols[np.arange(symbols.shape[1]) < lengths[:, None]] = (
        encoded.indices.to_numpy() + 1
    )
    return _EncodedPhrases(encoded.dictionary, symbols, table["items"].combine_chunks())


def _search_phrase_block(
    block: Broadcast, shard_bytes: int, prior_spans: Column
) -> Column:
    @F.arrow_udf(f"n_words LONG, spans {_SPANS_SCHEMA}, items ARRAY<STRING>")
    def search_shards(texts: pa.Array, spans: pa.Array) -> pa.Array:
        phrases = _EncodedPhrases(*block.value)
        shards = pieces(texts, shard_bytes)
        return pa.concat_arrays(
            [_search_shard(texts[shard], spans[shard], phrases) for shard in shards]
        )

    return search_shards(text(), prior_spans)


def _search_shard(
    texts: pa.Array, prior_spans: pa.ListArray, phrases: _EncodedPhrases
) -> pa.StructArray:
    """Index and search one shard, merging its matches with the spans from previous blocks."""
    words, first_bytes, end_bytes = _split_words(
        _DOCUMENT_SEPARATOR.join([*iter_text_bytes(texts), b""])
    )
    sizes = pc.binary_length(texts).to_numpy() + len(_DOCUMENT_SEPARATOR)
    byte_offsets = np.append(0, np.cumsum(sizes))
    word_offsets = np.searchsorted(first_bytes, byte_offsets)

    symbols = pc.index_in(words, phrases.vocabulary).fill_null(-1).to_numpy() + 1
    phrase_ids, starts = FmIndex(symbols, len(phrases.vocabulary) + 1).find(
        phrases.symbols
    )
    ends = starts + np.count_nonzero(phrases.symbols[phrase_ids], axis=1)

    def get_doc_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(word_offsets, positions, side="right") - 1

    shift = np.repeat(word_offsets[:-1], prior_spans.value_lengths())
    flat_spans = prior_spans.flatten()
    span_starts, span_ends = _merge_spans(
        np.append(starts, flat_spans.field("first_word").to_numpy() + shift),
        np.append(ends, flat_spans.field("end_word").to_numpy() + shift),
    )
    span_docs = get_doc_indices(span_starts)
    word_spans = np.array([span_starts, span_ends]) - word_offsets[span_docs]
    byte_spans = (
        np.array([first_bytes[span_starts], end_bytes[span_ends - 1]])
        - byte_offsets[span_docs]
    )
    spans = pa.StructArray.from_arrays(
        np.int32([*word_spans, *byte_spans]), _SPAN_FIELDS
    )

    match_docs, match_phrases = np.divmod(
        np.unique(get_doc_indices(starts) << 32 | phrase_ids), 1 << 32
    )
    items = phrases.items.take(match_phrases)
    fields = [
        np.diff(word_offsets) - 1,
        _group_by_document(spans, span_docs, len(texts)),
        _group_by_document(
            items.flatten(), np.repeat(match_docs, items.value_lengths()), len(texts)
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "spans", "items"])


def _split_words(content: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased words and their start and end byte offsets."""
    word_mask = np.frombuffer(content.translate(_IS_WORD_BYTE), bool)
    starts, ends = np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
    offsets = np.append(0, np.cumsum(ends - starts))
    word_bytes = content.translate(None, _SEPARATORS).lower()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), starts, ends


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _group_by_document(
    values: pa.Array, doc_indices: np.ndarray, n_documents: int
) -> pa.ListArray:
    offsets = np.searchsorted(doc_indices, np.arange(n_documents + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _remove_spans(spans: Column) -> Column:
    def build_clean_text(content: Column) -> Column:
        clean_segments = between(
            spans["first_byte"],
            spans["end_byte"],
            F.length(content),
            lambda start, length: F.substring(content, start, length).cast("string"),
        )
        return F.array_join(clean_segments, "")

    return F.when(
        F.size(spans) > 0, let(text().cast("binary"), build_clean_text)
    ).otherwise(F.col("text"))
