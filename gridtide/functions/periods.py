"""Calendar arithmetic on wall-clock timestamps (TIMESTAMP_NTZ).

Exports have no time zone and every day has 24 wall-clock hours. `date_trunc` and `timestampdiff`
are avoided because they would convert through the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

GRAIN_SECONDS = {"hour": HOUR, "day": DAY, "week": WEEK}
GRAINS = tuple(GRAIN_SECONDS)


def timestamp_ntz_literal(text: str) -> Column:
    """Build a TIMESTAMP_NTZ literal from text such as ``2024-07-01`` or ``2024-07-01 13:00:00``."""
    return F.lit(text).cast("timestamp_ntz")


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01."""
    return (timestamp - timestamp_ntz_literal("1970-01-01")).cast("long")


def from_seconds(seconds: Column | int) -> Column:
    """Convert wall-clock seconds since 1970-01-01 to a timestamp; the inverse of `to_seconds`."""
    return add_seconds(timestamp_ntz_literal("1970-01-01"), seconds)


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add wall-clock seconds to a timestamp."""
    return timestamp + F.expr("INTERVAL 1 SECOND") * seconds


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return day_start(timestamp) + F.expr("INTERVAL 1 HOUR") * F.hour(timestamp)


def day_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def week_end(timestamp: Column) -> Column:
    """Return the last date of the timestamp's Monday-to-Sunday week."""
    return F.next_day(F.date_sub(timestamp.cast("date"), 1), "Sun")


def month_start(timestamp: Column) -> Column:
    """Return the first date of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def period_label(timestamp: Column, grain: str) -> Column:
    """Return the period label: the start of the hour or day, or the Sunday that ends the week."""
    if grain == "hour":
        return hour_start(timestamp)
    if grain == "day":
        return day_start(timestamp)
    if grain == "week":
        return week_end(timestamp).cast("timestamp_ntz")
    raise ValueError(f"Unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
