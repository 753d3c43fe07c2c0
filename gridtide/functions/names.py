"""Helpers for quoting, normalizing and parsing column headers.

Headers appear in two forms: as DataFrame column names, and as column values when many files
with different headers are processed at once. Each rule is implemented for both.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

START_HEADER = "Start date"
PRICE_UNIT = "/MWh"
ENERGY_UNIT = "[MWh]"

_TIME_NAME_PATTERN = "date|time"
_NON_ASCII_PATTERN = r"[^\x00-\x7F]"

# Maps normalized source titles to shorter measure names.
_SHORT_NAMES = {
    "germany_luxembourg": "germany",
    "hydro_pumped_storage": "pumped_storage",
    "network_security_of_the_tsos": "network_security",
    "total_grid_load": "grid_load",
}


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, since headers contain spaces, dots and brackets."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping special characters."""
    return F.col(quoted(name))


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema fragment that declares the named columns as doubles."""
    return ", ".join(f"{quoted(name)} DOUBLE" for name in names)


def is_time_name(name: str) -> bool:
    """Return whether the name indicates a date or time column."""
    return re.search(_TIME_NAME_PATTERN, name.lower()) is not None


def is_time_header(header: Column) -> Column:
    """Apply the `is_time_name` rule to headers stored as column values."""
    return header.rlike(f"(?i){_TIME_NAME_PATTERN}")


def clean_name(name: str) -> str:
    """Trim spaces, then remove non-ASCII characters, so the euro price unit becomes ``[/MWh]``."""
    return re.sub(_NON_ASCII_PATTERN, "", name.strip(" "))


def clean_header(header: Column) -> Column:
    """Apply the `clean_name` rule to headers stored as column values."""
    return F.regexp_replace(F.trim(header), _NON_ASCII_PATTERN, "")


def header_unit(header: Column) -> Column:
    """Extract the unit between the first ``[`` and the next ``]``; null if there is no such pair."""
    return F.get(F.regexp_extract_all(header, F.lit(r"\[([^\]]*)\]")), 0)


def measure_name(header: str) -> str:
    """Short name of a header: ``France (export) [MWh] ...`` gives ``france_export``.

    Non-ASCII characters are spelled as their code point, so that titles which differ only
    by a symbol stay apart.
    """
    title = header.split("[")[0].lower()
    title = re.sub(
        _NON_ASCII_PATTERN, lambda match: f"u{ord(match.group()):04x}", title
    )
    name = "_".join(re.findall("[a-z0-9]+", title))
    return _SHORT_NAMES.get(name, name)
