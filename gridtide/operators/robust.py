"""Per-key linear regression with the Huber loss, which limits the influence of outliers.

All keys are fitted together with a damped Newton method. Each iteration joins the points to a
table of candidate coefficients and aggregates once. The table is materialized between iterations,
and keys are removed as they converge.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import ZERO_TOLERANCE, finite_or_null
from gridtide.operators.columns import union_all
from gridtide.operators.joins import COPIES
from gridtide.operators.ranks import compute_medians_by_rank
from gridtide.operators.regression import fit_lines, predict_at
from gridtide.sources.scratch import materialize

# A key has converged once its next step size, relative to its delta, is within this tolerance.
_TOLERANCE = 1e-11

# Damping scales the outliers' reweighted-least-squares contribution to the Hessian. At 0 this is
# a pure Newton step, exact once the outliers are known; at 1 the step cannot increase the loss.
_MIN_DAMPING = 1e-12
_RETRY_DAMPING = 1e-2
_DAMPING_FACTOR = 10.0
_LOSS_ROUNDING = 1e-13


def fit_huber_lines(
    pairs: DataFrame, keys: Sequence[str], min_distinct_x: int = 30
) -> DataFrame:
    """Regress y on x per key and return the OLS coefficients, ``delta`` and Huber coefficients.

    ``delta``, the threshold above which the loss is linear, is twice the median absolute OLS
    residual. ``pairs`` must include a key and the `COPIES` frequency weight.
    """
    keys = list(keys)
    pairs = materialize(pairs.select(*keys, "x", "y", COPIES))
    ols_fits = materialize(fit_lines(pairs, keys, min_distinct_x))
    x_stddev = F.sqrt(F.col("sxx") / F.col("n"))
    # Optimise a correction to the OLS fit, using standardised x.
    points = materialize(
        pairs.join(ols_fits, keys).select(
            *keys,
            COPIES,
            F.try_divide(F.col("x") - F.col("mean_x"), x_stddev).alias("u"),
            (F.col("y") - predict_at(F.col("x"))).alias("residual"),
        )
    )
    abs_residuals = points.withColumn("size", F.abs("residual"))
    medians = compute_medians_by_rank(abs_residuals, keys, "size", F.col(COPIES))
    deltas = medians.select(*keys, (2 * F.col("median")).alias("delta"))
    slope_change = F.try_divide("tilt", x_stddev)
    return ols_fits.join(_minimise_huber_loss(points, deltas, keys), keys).select(
        *keys,
        "n",
        F.col("slope").alias("ols_slope"),
        F.col("intercept").alias("ols_intercept"),
        "delta",
        (F.col("slope") + slope_change).alias("slope"),
        (F.col("intercept") + F.col("level") - slope_change * F.col("mean_x")).alias(
            "intercept"
        ),
    )


def _minimise_huber_loss(
    points: DataFrame, deltas: DataFrame, keys: list[str]
) -> DataFrame:
    """Fit the residuals per key, returning the optimal intercept ``level`` and slope ``tilt``."""
    trials = deltas.withColumns(
        {
            "level": F.lit(0.0),
            "tilt": F.lit(0.0),
            "damping": F.lit(_MIN_DAMPING),
            "is_done": F.coalesce(F.col("delta") < ZERO_TOLERANCE, F.lit(True)),
        }
    )
    finished, n_keys_in_points = [], None
    while True:
        trials = materialize(trials)
        n_keys_in_points = n_keys_in_points or trials.count()
        finished.append(
            trials.filter("is_done").select(*keys, "delta", "level", "tilt")
        )
        trials = trials.filter(~F.col("is_done"))
        n_active = trials.count()
        if not n_active:
            return union_all(finished)
        if 2 * n_active <= n_keys_in_points:
            points = materialize(points.join(trials, keys, "semi"))
            n_keys_in_points = n_active
        trials = _next_trials(
            trials.join(_evaluate_trials(points, trials, keys), keys), keys
        )


def _evaluate_trials(
    points: DataFrame, trials: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute the loss, negative gradient and Hessian terms for each candidate fit."""
    u, delta = F.col("u"), F.col("delta")
    error = F.col("residual") - F.col("level") - F.col("tilt") * u
    clipped_error = F.greatest(-delta, F.least(error, delta))
    is_inlier = F.abs(error) <= delta

    def power_sums(weight: Column) -> Column:
        return F.array(
            *[F.sum(F.col(COPIES) * weight * power) for power in (1, u, u * u)]
        )

    return (
        points.join(trials, keys)
        .groupBy(*keys)
        .agg(
            F.sum(F.col(COPIES) * clipped_error * (error - clipped_error / 2)).alias(
                "loss"
            ),
            power_sums(clipped_error).alias("pull"),
            power_sums(is_inlier.cast("double")).alias("inliers"),
            power_sums(F.when(is_inlier, 0.0).otherwise(delta / F.abs(error))).alias(
                "outliers"
            ),
        )
    )


def _next_trials(evaluated: DataFrame, keys: list[str]) -> DataFrame:
    """Accept candidates that did not increase the loss, then step from the best fit so far."""
    trial = F.struct("level", "tilt", "loss", "pull", "inliers", "outliers")
    previous_best = F.col("best") if "best" in evaluated.columns else trial
    is_accepted = F.col("loss") <= previous_best["loss"] * (1 + _LOSS_ROUNDING)
    damping = F.col("damping")
    decreased = F.greatest(damping / _DAMPING_FACTOR, F.lit(_MIN_DAMPING))
    increased = F.least(
        F.greatest(damping * _DAMPING_FACTOR, F.lit(_RETRY_DAMPING)), F.lit(1.0)
    )
    updated = evaluated.withColumns(
        {
            "best": F.when(is_accepted, trial).otherwise(previous_best),
            "damping": F.when(is_accepted, decreased).otherwise(increased),
            "is_stuck": ~is_accepted & (damping >= 1),
        }
    )

    best = F.col("best")
    h0, h1, h2 = (best["inliers"][i] + damping * best["outliers"][i] for i in range(3))
    g0, g1 = best["pull"][0], best["pull"][1]
    intercept_step = F.try_divide(h2 * g0 - h1 * g1, h0 * h2 - h1 * h1)
    slope_step = F.try_divide(h0 * g1 - h1 * g0, h0 * h2 - h1 * h1)
    tolerance = _TOLERANCE * F.col("delta")
    # If the minimum is not unique, rounding error keeps the step large, so check the gradient too.
    is_stationary = F.abs(g0) + F.abs(g1) <= tolerance * (
        best["inliers"][0] + best["outliers"][0]
    )
    is_large_step = (
        finite_or_null(F.abs(intercept_step) + F.abs(slope_step)) > tolerance
    )
    is_active = F.coalesce(
        is_large_step & ~is_stationary & ~F.col("is_stuck"), F.lit(False)
    )
    return updated.select(
        *keys,
        "delta",
        "best",
        "damping",
        (best["level"] + F.when(is_active, intercept_step).otherwise(0.0)).alias(
            "level"
        ),
        (best["tilt"] + F.when(is_active, slope_step).otherwise(0.0)).alias("tilt"),
        (~is_active).alias("is_done"),
    )
