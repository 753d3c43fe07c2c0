"""Parse and format delimited text whose schema is known only at runtime.

`from_csv` and `to_csv` need one schema for all rows. These expressions work on arrays, so that
files with different headers can share a Spark job.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTE = '"'


@dataclass(frozen=True)
class Dialect:
    """CSV dialect: the cell separator and whether cells may be double-quoted."""

    separator: str
    quoted: bool

    def split(self, line: Column) -> Column:
        """Split a line into cells; null if quoting is enabled and the quotes are unbalanced."""
        return (split_quoted if self.quoted else split_plain)(line, self.separator)


SEMICOLON_DIALECT = Dialect(";", quoted=False)
QUOTED_COMMA_DIALECT = Dialect(",", quoted=True)


def split_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping any leading byte-order mark."""
    return F.array_remove(F.split(text, rf"\A{_BYTE_ORDER_MARK}|\r?\n"), "")


def split_plain(line: Column, separator: str) -> Column:
    """Split a line into cells, treating quotes as ordinary characters."""
    return F.split(line, re.escape(separator))


def split_quoted(line: Column, separator: str) -> Column:
    """Split a line into cells, respecting double quotes; null if the quotes are unbalanced."""
    escaped_separator = re.escape(separator)
    cell_pattern = F.lit(
        f'((?:[^{escaped_separator}"]++|"[^"]*+")*+){escaped_separator}'
    )
    cells = F.regexp_extract_all(F.concat(line, F.lit(separator)), cell_pattern)
    is_balanced = F.regexp_count(line, F.lit(_QUOTE)) % 2 == 0
    return F.when(~line.contains(_QUOTE), split_plain(line, separator)).when(
        is_balanced, F.transform(cells, _unquote)
    )


def join_cells(cells: Column) -> Column:
    """Join cells into a CSV line. Nulls are empty; only cells with a comma or quote are quoted."""
    return F.array_join(F.transform(cells, _quote_if_needed), ",", "")


def format_number(value: Column) -> Column:
    """Format a double in plain decimal notation that `parse_number` can read back."""
    return F.call_function("format_number", value, F.lit("0.0" + "#" * 30))


def _unquote(cell: Column) -> Column:
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    is_quoted = cell.startswith(_QUOTE) & cell.endswith(_QUOTE)
    return F.when(
        is_quoted, F.replace(inner, F.lit(_QUOTE * 2), F.lit(_QUOTE))
    ).otherwise(cell)


def _quote_if_needed(cell: Column) -> Column:
    quote = F.lit(_QUOTE)
    quoted_cell = F.concat(quote, F.replace(cell, quote, F.lit(_QUOTE * 2)), quote)
    return F.when(cell.contains(",") | cell.contains(_QUOTE), quoted_cell).otherwise(
        cell
    )
