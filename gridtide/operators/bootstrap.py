"""Bootstrap confidence bands for fitted regression lines.

Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each row gets a Poisson(1) weight in each
resample, so a pair with ``n`` copies gets a Poisson(n) weight. Weights are independent of other
rows, so all resamples are aggregated in one pass, regardless of how a key's rows are partitioned
across the cluster.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.draws import DEFAULT_SEED, random_sort_key
from gridtide.functions.names import double_columns_ddl
from gridtide.operators.columns import extend_schema
from gridtide.operators.groups import repartition_into_equal_ranges
from gridtide.operators.joins import COPIES
from gridtide.operators.regression import evaluate_lines_on_grid, fit_lines, predict_at
from gridtide.sources.scratch import materialize

_TAIL_PROBABILITY = 0.025
_PAIRS_PER_TASK = 100_000
_REGRESSION_TERMS = ("one", "dx", "residual", "dx_dx", "dx_residual")


def bootstrap_band(
    pairs: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    min_distinct_x: int = 30,
    resamples: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each key's regression line of y on x with a 95% percentile bootstrap band.

    ``pairs`` must have a `COPIES` column. Together with x and y, ``id_cols`` must uniquely
    identify a pair within its key; this makes the random draws reproducible.
    """
    pairs = materialize(pairs)
    lines = materialize(fit_lines(pairs, keys, min_distinct_x))
    dx = F.col("x") - F.col("mean_x")
    residual = F.col("y") - predict_at(F.col("x"))
    terms = [F.lit(1.0), dx, residual, dx * dx, dx * residual]
    centred = pairs.join(lines, list(keys)).select(
        *keys,
        COPIES,
        random_sort_key(seed, "resample", *keys, *id_cols, "x", "y").alias("draw"),
        *[term.alias(name) for name, term in zip(_REGRESSION_TERMS, terms)],
    )
    centred = repartition_into_equal_ranges(
        centred, [*keys, "draw"], pairs.count(), _PAIRS_PER_TASK
    )
    resample_fits = (
        _fit_resamples(centred, keys, resamples, seed)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("level", "tilt")).alias("_fits"))
    )
    offsets = F.sort_array(
        F.transform("_fits", lambda fit: fit["level"] + fit["tilt"] * dx)
    )
    return (
        evaluate_lines_on_grid(resample_fits.join(lines, list(keys)))
        .withColumn("_offsets", offsets)
        .select(
            *keys,
            "point_no",
            "n",
            "x",
            "fitted",
            (F.col("fitted") + _percentile(F.col("_offsets"), _TAIL_PROBABILITY)).alias(
                "band_low"
            ),
            (
                F.col("fitted") + _percentile(F.col("_offsets"), 1 - _TAIL_PROBABILITY)
            ).alias("band_high"),
        )
    )


def _fit_resamples(
    centred: DataFrame, keys: Sequence[str], resamples: int, seed: int
) -> DataFrame:
    """Fit a line to each resample's residuals, giving its deviation from the original fit."""
    keys = list(keys)

    def compute_weighted_sums(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, pairs in batch.groupby(keys):
                sums = np.zeros((resamples, len(_REGRESSION_TERMS)))
                term_matrix = pairs[list(_REGRESSION_TERMS)].to_numpy()
                for draw, copies, terms in zip(
                    pairs["draw"], pairs[COPIES], term_matrix
                ):
                    weights = np.random.default_rng(draw % 2**64).poisson(
                        copies, resamples
                    )
                    sums += np.outer(weights, terms)
                key_data = dict(zip(keys, key)) | {"_resample": np.arange(resamples)}
                yield pd.DataFrame(key_data | dict(zip(_REGRESSION_TERMS, sums.T)))

    def weighted_mean(term: str) -> Column:
        return F.try_divide(F.sum(term), F.sum("one"))

    mean_dx = weighted_mean("dx")
    mean_residual = weighted_mean("residual")
    slope = F.try_divide(
        weighted_mean("dx_residual") - mean_dx * mean_residual,
        weighted_mean("dx_dx") - mean_dx * mean_dx,
    )
    schema = extend_schema(
        centred.select(keys), f"_resample LONG, {double_columns_ddl(_REGRESSION_TERMS)}"
    )
    return (
        centred.mapInPandas(compute_weighted_sums, schema)
        .groupBy(*keys, "_resample")
        .agg(slope.alias("tilt"), (mean_residual - slope * mean_dx).alias("level"))
        .dropna(subset="tilt")
    )


def _percentile(sorted_values: Column, probability: float) -> Column:
    rank = (F.size(sorted_values) - 1) * probability
    lower = F.get(sorted_values, F.floor(rank).cast("int"))
    upper = F.get(sorted_values, F.ceil(rank).cast("int"))
    return lower + (rank - F.floor(rank)) * (upper - lower)
