"""Mix sources to target weights by upsampling and downsampling whole documents.

A sampling rate of 1.4 gives each document one copy, and a second with probability 0.4. Sampled
independently, those second copies would miss the target by a random amount. The pivotal method
(Deville and Tillé, Biometrika 1998) instead pairs documents and shifts probability between them
until one reaches 0 or 1. Each step preserves both expectations and the pair's expected word count,
so a source ends with a single undecided document.

Pairs are resolved in a tree reduction over the shuffled documents. Each node has a bounded number
of children and passes one residual up, so no source ever has to fit in a single task.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridtide.functions.arithmetic import constant_array
from gridtide.functions.draws import DEFAULT_SEED
from gridtide.llm.batches import run_start_mask, splitmix64, rebatch_by_key
from gridtide.llm.tables import (
    content_hash,
    numbered,
    unused_column_name,
    materialize,
    with_row_ids,
)

MAX_COPIES = 3
FAN_IN = 256

_PLAN_COLUMNS = ("source_size", "target", "copies")
# ``mass`` is the size times the probability of an extra copy.
_ROUNDING_SCHEMA = "row LONG, number LONG, source_key LONG, size LONG, mass DOUBLE"
_ROWS_PER_BATCH = 100_000


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = DEFAULT_SEED,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have a ``source`` and a ``size``.

    ``weights`` has a ``source`` and its ``weight``; see `compute_source_targets`. Each source's sum
    of ``copies * size`` is within half a document's size of its target, because the last undecided
    document is rounded to the nearest whole copy. ``fan_in`` is the tree's branching factor.

    A null source is treated as its own source. A null size counts as 0, and rows of size 0 get no
    copies. Duplicate rows are sampled individually. The result depends on the rows and the seed,
    not on row order or partitioning. Empty input gives empty output. Input columns with the same
    names as the added ones are replaced.
    """
    if fan_in < 2:
        raise ValueError("A node of the tree needs at least two children")
    docs = docs.drop(*_PLAN_COLUMNS)
    rows, row_id = with_row_ids(docs)
    units = rows.select(
        F.col(row_id).alias("row"),
        "source",
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        content_hash(docs, seed).alias("draw"),
    )
    units, n_rows = numbered(units, "source", "draw", "row")
    targets = compute_source_targets(units, weights, total_share, max_copies)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    units = _join_on_source(units, targets).withColumn("rate", rate)

    residuals = units.selectExpr(
        "row",
        "number",
        "xxhash64(source) AS source_key",
        "size",
        "size * (rate % 1) AS mass",
    )
    rounded_up = _round_in_tree(residuals.filter("mass > 0"), n_rows, fan_in, seed)
    plan = units.join(
        rounded_up.withColumn("extra", F.lit(1)), "row", "left"
    ).selectExpr(
        f"row AS {row_id}",
        "source_size",
        "target",
        "int(floor(rate) + nvl(extra, 0)) AS copies",
    )
    return rows.join(plan, row_id).drop(row_id)


def repeat_rows(planned: DataFrame) -> DataFrame:
    """Repeat each `plan_mix` row ``copies`` times and drop the plan columns."""
    copy_column = unused_column_name(planned, "_copy")
    repeats = F.array_repeat(F.lit(0), F.col("copies"))
    return planned.withColumn(copy_column, F.explode(repeats)).drop(
        copy_column, *_PLAN_COLUMNS
    )


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to the sources in code point order, nulls last."""
    sources, _ = numbered(
        docs.select("source").distinct(), F.col("source").asc_nulls_last()
    )
    index = (F.col("number") % len(cycle)).cast("int")
    return sources.select(
        "source", F.get(constant_array(cycle, "double"), index).alias("weight")
    )


def compute_source_targets(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` size.

    A budget of ``total_share`` times the total size is allocated by weight. Each target is capped
    at ``max_copies`` times its source's size, and the excess is redistributed among the others.
    Duplicate weights are summed; a source without a positive weight is left out of the mix. Sources
    are not collected to the driver, as there may be one for every web host.
    """
    sizes = docs.groupBy("source").agg(
        F.nvl(F.sum("size"), F.lit(0)).alias("source_size")
    )
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_copies)
    sources = materialize(_join_on_source(sizes, weights))

    scale = 0.0
    while True:
        is_capped = cap <= scale * weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (total_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_scale <= scale:
            target = F.least(cap, scale * weight)
            return sources.select("source", "source_size", target.alias("target"))
        scale = next_scale


def round_pairwise(
    nodes: np.ndarray, residuals: dict[str, np.ndarray], key: str
) -> np.ndarray:
    """Return the masses after rounding adjacent pairs to at most one fractional row per node."""
    size = residuals["size"]
    mass = residuals["mass"].copy()
    undecided = np.arange(len(mass))
    for step in count():
        undecided = undecided[
            (mass[undecided] > 0) & (mass[undecided] < size[undecided])
        ]
        index = np.arange(len(undecided))
        index_in_node = index - np.maximum.accumulate(
            index * run_start_mask(nodes[undecided])
        )
        right_indices = np.flatnonzero(index_in_node % 2)
        if not len(right_indices):
            return mass
        a = undecided[right_indices - 1]
        b = undecided[right_indices]
        pair_mass = mass[a] + mass[b]
        max_a = np.minimum(pair_mass, size[a])
        max_b = np.minimum(pair_mass, size[b])
        min_a = pair_mass - max_b
        draw = (
            splitmix64(
                residuals["number"][a], xxh64_intdigest(f"{key}:{step}".encode())
            )
            / 2.0**64
        )
        shift_to_a = draw * (max_a - min_a) < mass[a] - min_a
        mass[a] = np.where(shift_to_a, max_a, min_a)
        mass[b] = np.where(shift_to_a, pair_mass - max_a, max_b)


def _round_in_tree(
    residuals: DataFrame, n_rows: int, fan_in: int, seed: int
) -> DataFrame:
    """Round the residuals by tree reduction and return each ``row`` that gets an extra copy."""
    is_fractional = F.expr("0 < mass AND mass < size")
    decided, span = [], 1
    while span < n_rows:
        span *= fan_in
        with_nodes = residuals.withColumn(
            "node", F.expr(f"xxhash64(source_key, number div {span})")
        )
        round_level = partial(_round_tree_level, key=f"mix:{seed}:{span}")
        partitioned = with_nodes.repartition("node").sortWithinPartitions(
            "node", "number"
        )
        rounded = materialize(partitioned.mapInArrow(round_level, _ROUNDING_SCHEMA))
        decided.append(rounded.filter(~is_fractional))
        residuals = rounded.filter(is_fractional)
    return (
        reduce(DataFrame.unionByName, decided, residuals)
        .filter("2 * mass >= size")
        .select("row")
    )


def _round_tree_level(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for residuals in rebatch_by_key(batches, "node", _ROWS_PER_BATCH):
        nodes = residuals.pop("node")
        yield pa.record_batch(
            residuals | {"mass": round_pairwise(nodes, residuals, key)}
        )


def _join_on_source(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    lookup = lookup.withColumnRenamed("source", "of_source")
    return rows.join(lookup, same_source, "left").drop("of_source")
