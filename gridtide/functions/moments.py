"""Correlation and least-squares regression from mergeable moments.

Aggregate with `paired_moments` first; the other expressions read its output columns. Spark's
built-in `corr` raises on a constant column in ANSI mode, and merged partial sums of squares may
not be exactly zero for such a column, so constant columns are detected by comparing min and max.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import finite_or_null


def paired_moments(x: Column, y: Column) -> list[Column]:
    """Return aggregates over rows where both values are non-null. Spark prunes unused ones."""
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    return [
        F.regr_count(y, x).alias("n"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.regr_avgy(y, x).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.min(paired_x).alias("min_x"),
        F.max(paired_x).alias("max_x"),
        F.min(paired_y).alias("min_y"),
        F.max(paired_y).alias("max_y"),
    ]


def pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Compute correlation from moments, clamped to [-1, 1]; null if a sum of squares is zero."""
    ratio = finite_or_null(
        F.try_divide(sxy, F.when(sxx == syy, sxx).otherwise(F.sqrt(sxx) * F.sqrt(syy)))
    )
    return F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)


def correlation() -> Column:
    """Return the Pearson correlation, or null if x or y has no variance."""
    return F.when(
        _has_variance("x") & _has_variance("y"),
        pearson(F.col("sxy"), F.col("sxx"), F.col("syy")),
    )


def slope() -> Column:
    """Return the least-squares slope of y on x, or null if x has no variance."""
    return F.when(_has_variance("x"), finite_or_null(F.try_divide("sxy", "sxx")))


def intercept() -> Column:
    """Return the least-squares intercept corresponding to `slope`."""
    return finite_or_null(F.col("mean_y") - slope() * F.col("mean_x"))


def _has_variance(variable: str) -> Column:
    return F.col(f"min_{variable}") < F.col(f"max_{variable}")
