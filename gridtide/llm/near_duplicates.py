"""Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints.

The search shuffles only fingerprints, which are deduplicated first, so any number of exact
duplicates costs the same as one document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridtide.llm.ball_hashing import links_within
from gridtide.llm.batches import iter_text_bytes
from gridtide.llm.components import connected_components, with_roots
from gridtide.llm.expressions import text
from gridtide.llm.simhash import majority_simhash
from gridtide.llm.tables import DOCUMENT_KEY, unused_column_name, materialize, text_hash

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Matches the seed of Spark's built-in xxhash64.
_HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their `fingerprint` differs in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts have the
    fingerprint 0 and are linked like any other. Duplicate rows are preserved. Rows with a null id
    are linked too, and ``component_id`` is null only if every id in the group is null. Empty input
    gives empty output. Texts are never truncated, a bit set in exactly half the hashes is 0, and
    other columns are ignored.
    """
    members, representatives = _cluster_documents(docs, shingle_words, max_distance)
    component_ids = representatives.select(
        "group", F.col("doc_id").alias("component_id")
    )
    return members.join(component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, then
    arbitrarily among rows with the same id and text.
    """
    _, representatives = _cluster_documents(docs, shingle_words, max_distance)
    key = unused_column_name(docs, "_document")
    unique_docs = docs.withColumn(key, F.struct("doc_id", text_hash())).dropDuplicates(
        [key]
    )
    return unique_docs.join(
        representatives.select(F.struct(*DOCUMENT_KEY).alias(key)), key, "semi"
    ).drop(key)


def fingerprint(texts: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of each full, non-null text as a signed long.

    Text is ASCII-lowercased and split on ASCII whitespace. Its shingles, including duplicates, are
    joined by spaces and hashed with XXH64; a text shorter than ``shingle_words`` is one shingle.
    """

    def fingerprint_text(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
        hashes = np.fromiter(digests, np.uint64)
        return majority_simhash(hashes, np.array([len(hashes)]))[0]

    @F.arrow_udf("long")
    def simhash(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(map(fingerprint_text, iter_text_bytes(batch)), np.int64)
        )

    return simhash(texts)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key, fingerprint and ``group``, and each group's representative key."""
    fingerprint_column = fingerprint(text(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", text_hash(), fingerprint_column))
    edges = links_within(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    members = with_roots(
        fingerprints, connected_components(edges), "fingerprint", "group"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    representatives = members.groupBy("group").agg(F.min(sort_key).alias("first"))
    return members, materialize(
        representatives.select("group", "first.doc_id", "first.version")
    )
