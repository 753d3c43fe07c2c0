"""Row-wise arithmetic that represents missing values as null and guards against division by zero."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.functions.names import quoted

# Averaging prices that cancel out leaves floating-point error, so treat values this small as zero.
ZERO_TOLERANCE = 1e-9


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right; null if any term is null."""
    return reduce(operator.add, terms)


def constant_array(values: Sequence[float], element_type: str) -> Column:
    """Build an array of one or more numbers from a single literal to keep the query plan small."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def row_non_null_count(names: Sequence[str]) -> Column:
    """Count the non-null values across the named columns."""
    return F.expr(
        " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in names) or "0"
    )


def row_sum(names: Sequence[str]) -> Column:
    """Sum the named columns in the given order, ignoring nulls; 0 if all are null."""
    return F.expr(" + ".join(f"coalesce({quoted(name)}, 0D)" for name in names) or "0D")


def row_mean(names: Sequence[str]) -> Column:
    """Average the named columns, ignoring nulls; null if all are null."""
    return F.try_divide(row_sum(names), row_non_null_count(names))


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with exactly zero."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base``, or null if ``base`` is zero.

    A negative base keeps its sign, so a change from -10 to -5 returns -50.
    """
    return (F.try_divide(value, base) - 1) * 100


def select_by_key(selector: Column, choices: Mapping[object, object]) -> Column:
    """Look up the selector's value in ``choices``; null if no key matches."""
    return F.coalesce(
        *[F.when(selector == key, value) for key, value in choices.items()]
    )
