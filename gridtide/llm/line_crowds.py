"""Link similar lines that share a substring, without materialising a row per pair.

Each oversized candidate bucket (a ``crowd``) is split into size-bounded blocks, and each pair of
blocks forms a tile. A tile verifies its closest pairs first, skips pairs that are already
connected, and emits only edges that merge components. The resulting components are identical to
those from verifying every pair.

Close lines that never become connected must all be compared, which is quadratic in bucket size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.llm.components import build_local_forest
from gridtide.llm.line_pairs import (
    SIGNATURE_SCHEMA,
    find_close_pairs_between,
    with_line_signatures,
)
from gridtide.llm.tables import materialize, stored_step

BLOCK_LINES = 512

PairVerifier = Callable[[list[str], list[str]], np.ndarray]

_PAIRS_PER_BATCH = 1024


@stored_step
def crowd_links(
    crowds: DataFrame,
    lines: DataFrame,
    min_similarity: float,
    judge: PairVerifier,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Return edges ``(a, b)`` that span all similar candidate pairs within oversized buckets.

    ``crowds`` holds the oversized buckets that `find_candidate_pairs` found in ``lines``. ``judge``
    takes two parallel lists of line texts and returns a boolean mask of the similar pairs.
    """

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch["start"].to_numpy()
            for start in np.unique(starts).tolist():
                yield with_line_signatures(batch.filter(starts == start), start)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        ids = tile["id"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == block) for block in (blocks.min(), blocks.max())
        )
        pairs = find_close_pairs_between(
            tile, left, right, tile["start"][0].as_py(), min_similarity
        )
        a, b = find_spanning_edges(
            pairs, tile["group"].to_numpy(), tile["wording"].to_pylist(), judge
        )
        return pa.table({"a": ids[a], "b": ids[b]})

    bucket_key = ["start", "crowd"]
    members = materialize(
        crowds.groupBy(*bucket_key, "id").agg(
            F.collect_list("seed").alias("crowd_seeds")
        )
    )
    block_counts = members.groupBy(bucket_key).agg(
        F.ceil(F.count("*") / block_lines).alias("n_blocks")
    )
    member_lines = members.join(block_counts, bucket_key).join(lines, "id")
    blocked = member_lines.mapInArrow(
        add_signatures, f"{member_lines.schema.toDDL()}, {SIGNATURE_SCHEMA}"
    ).drop("outline")
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))
    replicated = blocked.withColumn(
        "other", F.expr("explode(sequence(0, n_blocks - 1))")
    )
    tiles = replicated.selectExpr(
        "*", "least(block, other) * n_blocks + greatest(block, other) AS tile"
    )
    return tiles.groupBy(*bucket_key, "tile").applyInArrow(
        find_tile_edges, "a LONG, b LONG"
    )


def find_spanning_edges(
    pairs: np.ndarray, groups: np.ndarray, line_texts: list[str], judge: PairVerifier
) -> np.ndarray:
    """Return the similar row pairs that form a spanning forest over the existing ``groups``."""
    groups = np.unique(groups, return_inverse=True)[1]
    edges = [pairs[:, :0]]
    while pairs.size:
        batch, pairs = np.hsplit(pairs, [_PAIRS_PER_BATCH])
        similar = batch[
            :, judge(*([line_texts[row] for row in side] for side in batch.tolist()))
        ]
        if similar.size:
            forest = build_local_forest(*groups[similar])
            roots = np.arange(len(groups))
            edges.append(similar[:, forest.spanning])
            roots[forest.nodes] = forest.roots
            groups = roots[groups]
            pairs = pairs[:, np.not_equal(*groups[pairs])]
    return np.hstack(edges)
