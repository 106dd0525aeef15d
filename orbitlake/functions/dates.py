"""Calendar expressions over zoneless timestamps.

All functions return ``Column`` objects built from Spark built-ins, so they
stay inside whole-stage codegen and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orbitlake.operators.columns import as_column

# Zoneless origin of epoch milliseconds.
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a zoneless UTC timestamp.

    ``timestamp_millis`` would go through the session zone; adding the
    milliseconds to a zoneless origin keeps the wall-clock value in any zone.
    Negative values count back from the origin and null stays null.
    """
    return F.timestamp_add("MILLISECOND", as_column(ms), F.expr(_EPOCH_NTZ))


def year_of(ts: Column | str) -> Column:
    """Calendar year of a timestamp or date."""
    return F.year(as_column(ts))


def month_of(ts: Column | str) -> Column:
    """Calendar month, 1 to 12, of a timestamp or date."""
    return F.month(as_column(ts))


def week_of_month(ts: Column | str) -> Column:
    """Monday-based calendar row of the month, 1 to 6 (not the ISO week).

    ``ceil((day of month + weekday of the month's first day) / 7)`` with
    Monday as weekday 0.  Spark's ``weekday`` already counts from Monday.
    """
    d = F.to_date(as_column(ts))
    return F.ceil((F.dayofmonth(d) + F.weekday(F.trunc(d, "MM"))) / F.lit(7)).cast("int")


def date_part(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(as_column(ts))


def time_part(ts: Column | str) -> Column:
    """Time of day as ``HH:mm:ss`` text, 24-hour, fractions cut."""
    return F.date_format(as_column(ts), "HH:mm:ss")
