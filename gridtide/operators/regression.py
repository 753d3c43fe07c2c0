"""Least-squares regression per key, with each fit computed from a single aggregation.

Simple regression operators take *pairs*: rows with columns ``x``, ``y`` and optionally `COPIES`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import finite_or_null, total
from gridtide.functions.moments import intercept, slope
from gridtide.operators.cleaning import drop_incomplete_rows
from gridtide.operators.correlation import compute_moments_by_key

BAND_POINTS = 100
# Standard normal critical value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def fit_lines(
    pairs: DataFrame, keys: Sequence[str], min_distinct_x: int = 0
) -> DataFrame:
    """Regress y on x per key, returning ``slope``, ``intercept`` and the `paired_moments`.

    Keys with fewer than ``min_distinct_x`` distinct x values are excluded.
    """
    lines = _with_line_coefficients(compute_moments_by_key(pairs, keys))
    if not min_distinct_x:
        return lines
    distinct_counts = pairs.groupBy(*keys).agg(F.count_distinct("x").alias("_distinct"))
    return lines.join(
        distinct_counts.filter(F.col("_distinct") >= min_distinct_x), list(keys), "semi"
    )


def predict_at(x: Column) -> Column:
    """Return the predicted value at ``x`` from the row's ``intercept`` and ``slope``."""
    return F.col("intercept") + F.col("slope") * x


def evaluate_lines_on_grid(lines: DataFrame, n_points: int = BAND_POINTS) -> DataFrame:
    """Evaluate each line from `fit_lines` at evenly spaced ``x`` from ``min_x`` to ``max_x``."""
    point_no = F.col("point_no")
    min_x = F.col("min_x")
    max_x = F.col("max_x")
    x = F.when(point_no == n_points - 1, max_x).otherwise(
        min_x + (max_x - min_x) * point_no / (n_points - 1)
    )
    return (
        lines.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        .withColumn("x", x)
        .withColumn("fitted", predict_at(F.col("x")))
    )


def confidence_band(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's fitted line and analytic 95% confidence band from its `paired_moments`.

    Keys with fewer than three pairs or a constant x are excluded.
    """
    n = F.col("n")
    lines = _with_line_coefficients(moments).filter(
        (n >= 3) & F.col("slope").isNotNull()
    )
    variance = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)) / (
        n - 2
    )
    leverage = 1 / n + (F.col("x") - F.col("mean_x")) ** 2 / F.col("sxx")
    margin = _Z_95 * F.sqrt(variance * leverage)
    return evaluate_lines_on_grid(lines).select(
        *keys,
        "point_no",
        "n",
        "x",
        "fitted",
        (F.col("fitted") - margin).alias("band_low"),
        (F.col("fitted") + margin).alias("band_high"),
    )


def fit_linear_models(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    predictors: Sequence[str],
    min_rows: int = 30,
    min_determinant: float = 1e-6,
) -> DataFrame:
    """Fit a multiple linear regression per key, using only complete rows.

    Returns ``n``, ``intercept``, one ``b_<predictor>`` per predictor and ``r_squared``. The fit is
    null if there are too few rows, a column is constant, or the determinant of the predictors'
    correlation matrix shows them to be nearly collinear.
    """
    cols = [*predictors, target]
    target_index = len(predictors)
    entries = [(i, j) for i in range(target_index + 1) for j in range(target_index + 1)]
    normal_equations = (
        drop_incomplete_rows(df, cols)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.avg, cols)).alias("_means"),
            F.array(*[F.covar_pop(name, name) for name in cols]).alias("_variances"),
            F.least(*[F.min(name) < F.max(name) for name in cols]).alias("_all_vary"),
            F.lit(1.0).alias("_determinant"),
            *[
                F.covar_pop(cols[min(entry)], cols[max(entry)]).alias(
                    _matrix_entry_name(*entry)
                )
                for entry in entries
            ],
        )
    )
    for pivot in range(target_index):
        normal_equations = normal_equations.withColumns(
            _gauss_jordan_step(pivot, entries)
        )

    slopes = {
        f"b_{name}": F.col(_matrix_entry_name(i, target_index))
        for i, name in enumerate(predictors)
    }
    means = F.col("_means")
    results = {
        "intercept": means[target_index]
        - total(b * means[i] for i, b in enumerate(slopes.values())),
        **slopes,
        "r_squared": 1
        - F.try_divide(
            _matrix_entry_name(target_index, target_index),
            F.col("_variances")[target_index],
        ),
    }
    is_valid_fit = (
        (F.col("n") >= min_rows)
        & F.col("_all_vary")
        & (F.col("_determinant") >= min_determinant)
    )
    return normal_equations.select(
        *keys,
        "n",
        *[
            F.when(is_valid_fit, finite_or_null(value)).alias(name)
            for name, value in results.items()
        ],
    )


def _matrix_entry_name(row: int, column: int) -> str:
    return f"_m{row}_{column}"


def _gauss_jordan_step(
    pivot: int, entries: Sequence[tuple[int, int]]
) -> dict[str, Column]:
    """Return the column updates for one Gauss-Jordan step on each row's covariance matrix."""
    pivot_value = F.col(_matrix_entry_name(pivot, pivot))
    unexplained_fraction = F.try_divide(pivot_value, F.col("_variances")[pivot])
    updates = {"_determinant": F.col("_determinant") * unexplained_fraction}
    for i, j in entries:
        if j > pivot:
            ratio = F.try_divide(_matrix_entry_name(pivot, j), pivot_value)
            reduced = (
                F.col(_matrix_entry_name(i, j))
                - F.col(_matrix_entry_name(i, pivot)) * ratio
            )
            updates[_matrix_entry_name(i, j)] = ratio if i == pivot else reduced
    return updates


def _with_line_coefficients(moments: DataFrame) -> DataFrame:
    return moments.withColumns({"slope": slope(), "intercept": intercept()})
