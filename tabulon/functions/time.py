"""Epoch and calendar expressions.

Epoch seconds are converted with integer arithmetic, so a rating's date, year and hour do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600
# Start of year 1 and end of year 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_epoch(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Epoch seconds (a number or its text) as a formatted string in the session zone."""
    return F.from_unixtime(_col(col).try_cast("bigint"), fmt)


def epoch_to_date(col: Column | str) -> Column:
    """The UTC calendar date of epoch seconds (-1 gives 1969-12-31); zone independent."""
    c = _col(col).cast("bigint")
    return F.date_from_unix_date(_days(c).try_cast("int"))


def _days(c: Column) -> Column:
    # (x - pmod(x, 86400)) is an exact multiple of 86400, so the division is exact.
    whole = F.try_subtract(c, F.pmod(c, F.lit(SECONDS_PER_DAY)))
    return (whole / F.lit(SECONDS_PER_DAY)).try_cast("bigint")


def usable_epoch(col: Column | str) -> Column:
    """Epoch seconds that fall into the years 1 to 9999, as timestamps do; others give null."""
    c = _col(col)
    return F.when(c.between(FIRST_SECOND, LAST_SECOND), c)


def epoch_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds as a timestamp instant (UTC)."""
    return F.timestamp_seconds(_col(col))


def epoch_hour_start(col: Column | str) -> Column:
    """Epoch seconds truncated to the start of their UTC hour, as a timestamp."""
    c = _col(col).cast("bigint")
    return F.timestamp_seconds(c - F.pmod(c, F.lit(SECONDS_PER_HOUR)))


def year_of(col: Column | str) -> Column:
    """Calendar year of a date, as an integer."""
    return F.year(_col(col))


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(col), "month")
