"""Parse text cells into timestamps and numbers. Invalid cells yield null, not an error or NaN.

The parsers take column names and are written as SQL strings: a wide table needs dozens of them,
and one parsed expression is far cheaper to build than a chain of `Column` calls.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.functions.names import quoted

MISSING_VALUE_MARKER = "-"

# Accepted formats: `Feb 3, 2024 1:15 PM`, `Feb 3, 2024`, `2024-02-03 13:15:00`, `2024-02-03`.
_MONTH_NAME_TIME_FORMAT = "MMM d, yyyy[ h:mm a]"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_MONTH_NAME_TIME_PATTERN = rf"(?i)^ *[a-z]{{3}} \d\d?, {_YEAR_PATTERN}(?: (?:0?[1-9]|1[0-2]):[0-5]\d [ap]m)? *\z"
_ISO_TIME_PATTERN = (
    rf"^ *{_YEAR_PATTERN}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *\z"
)
_NON_FINITE_PATTERN = r"(?i)^ *[+-]?(?:nan|inf|infinity) *\z"

# Accepted timestamps that need no calendar validation, since every month has at least 28 days.
_SAFE_YEAR_PATTERN = r"(?:19|2\d)\d\d"
_SAFE_MONTH_NAME_TIME_PATTERN = (
    r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (?:1\d|2[0-8]|0?[1-9]), "
    rf"{_SAFE_YEAR_PATTERN}(?: (?:0?[1-9]|1[0-2]):[0-5]\d [AP]M)?"
)
_SAFE_ISO_TIME_PATTERN = rf"{_SAFE_YEAR_PATTERN}-(?:0[1-9]|1[0-2])-(?:1\d|2[0-8]|0[1-9])(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"

# A number written with fewer characters than this cannot overflow a double.
_OVERFLOW_LENGTH = 309


@dataclass(frozen=True)
class NumberFormat:
    """Decimal separator and optional thousands separator."""

    decimal: str = "."
    thousands: str | None = ","

    @property
    def pattern(self) -> str:
        """Regex that matches an entire numeric cell, including surrounding spaces."""
        integer_part = r"\d++"
        if self.thousands:
            integer_part += rf"|\d{{1,3}}+(?:{re.escape(self.thousands)}\d{{3}})++"
        return rf"^ *[+-]?(?:{integer_part})(?:{re.escape(self.decimal)}\d++)? *\z"


DECIMAL_POINT = NumberFormat()
DECIMAL_COMMA = NumberFormat(",", thousands=None)


def get_number_format(decimal: str) -> NumberFormat:
    """Return the format for a decimal separator. Only ``.`` allows a thousands separator."""
    return DECIMAL_POINT if decimal == "." else NumberFormat(decimal, thousands=None)


def parse_number(name: str, number_format: NumberFormat = DECIMAL_POINT) -> Column:
    """Parse the string column ``name`` as a finite double."""
    return F.expr(_parse_number_sql(quoted(name), number_format))


def parse_number_columns(
    names: Sequence[str], number_format: NumberFormat = DECIMAL_POINT
) -> Column:
    """Apply `parse_number` to multiple columns and return the results as one array.

    With one expression per column, the generated code for a wide table exceeds the JVM's
    compilation limit and runs several times slower than this loop.
    """
    columns_sql = ", ".join(map(quoted, names))
    return F.expr(
        f"transform(array({columns_sql}), cell -> {_parse_number_sql('cell', number_format)})"
    )


def parse_number_array(
    name: str, number_format: NumberFormat = DECIMAL_POINT
) -> Column:
    """Apply `parse_number` to each element of the array column ``name``."""
    return F.expr(
        f"transform({quoted(name)}, cell -> {_parse_number_sql('cell', number_format)})"
    )


def parse_time(name: str) -> Column:
    """Parse the string column ``name`` as TIMESTAMP_NTZ, regardless of the session time zone."""
    return F.expr(_parse_time_sql(quoted(name)))


def parse_time_array(name: str) -> Column:
    """Apply `parse_time` to each element of the array column ``name``."""
    return F.expr(f"transform({quoted(name)}, cell -> {_parse_time_sql('cell')})")


def parse_time_strict(name: str) -> Column:
    """Parse like `parse_time`, but fail the job on an unparseable cell. Nulls pass through."""
    cell = F.col(quoted(name))
    parse_error = F.raise_error(F.concat(F.lit(f"Unreadable time in {name}: "), cell))
    return F.when(cell.isNotNull(), F.coalesce(parse_time(name), parse_error))


def matches_safe_time_pattern(cell: Column) -> Column:
    """Run a cheap check that accepts most valid timestamps and nothing `parse_time` rejects."""
    return cell.isNotNull() & cell.rlike(
        rf"^(?:{_SAFE_MONTH_NAME_TIME_PATTERN}|{_SAFE_ISO_TIME_PATTERN})\z"
    )


def is_missing(cell: Column) -> Column:
    """Return whether a cell is null or contains only the publisher's missing-value marker."""
    return cell.isNull() | (F.trim(cell) == MISSING_VALUE_MARKER)


def missing_to_null(cell: Column) -> Column:
    """Replace the missing-value marker with null. Negative numbers are unaffected."""
    return F.when(~is_missing(cell), cell)


def is_non_finite_text(cell: Column) -> Column:
    """Return whether a cell's text represents NaN or infinity."""
    return cell.rlike(_NON_FINITE_PATTERN)


def _parse_number_sql(cell: str, number_format: NumberFormat) -> str:
    normalized = cell
    if number_format.thousands:
        normalized = f'replace({normalized}, r"{number_format.thousands}")'
    if number_format.decimal != ".":
        normalized = f"replace({normalized}, '{number_format.decimal}', '.')"
    value = f"try_cast({normalized} AS DOUBLE)"
    is_finite = (
        f"octet_length({cell}) < {_OVERFLOW_LENGTH} OR abs({value}) < double('inf')"
    )
    return (
        f'if({cell} RLIKE r"{number_format.pattern}" AND ({is_finite}), {value}, NULL)'
    )


def _parse_time_sql(cell: str) -> str:
    # try_to_timestamp is time-zone aware. Parse the cell as UTC and add its offset to the epoch
    # so that the session time zone cannot shift timestamps that fall in a DST gap.
    instant = (
        f"try_to_timestamp(concat(trim({cell}), 'Z'), '{_MONTH_NAME_TIME_FORMAT}X')"
    )
    return f"""CASE
        WHEN {cell} RLIKE r'{_MONTH_NAME_TIME_PATTERN}'
        THEN TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 SECOND * unix_seconds({instant})
        WHEN {cell} RLIKE r'{_ISO_TIME_PATTERN}' THEN try_cast({cell} AS TIMESTAMP_NTZ)
    END"""
