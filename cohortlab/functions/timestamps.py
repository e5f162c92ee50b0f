"""Column expressions for the marketplace's text times.

Purchase times arrive as ``DD-MM-YYYY HH:MM`` text with no zone. They are read by
position, the way the original analysis read them: day at characters 1-2, month at
4-5, year at 7-10, hour at 12-13 and minute at 15-16. Separators are ignored,
anything after the minute (such as seconds) is dropped, a bare 10-character date
means midnight, and every other shape gives NULL. All of it is built-in expressions,
so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _digits(text: Column, start: int, width: int) -> Column:
    return F.substring(text, start, width).rlike(f"^[0-9]{{{width}}}$")


def _number(text: Column, start: int, width: int) -> Column:
    return F.substring(text, start, width).cast("int")


def parse_day_month_year(text: Column) -> Column:
    """Positional ``DD-MM-YYYY HH:MM`` text to ``timestamp_ntz``; NULL when unreadable.

    An impossible date or time (31 February, hour 24) is NULL as well.
    """
    date_ok = _digits(text, 1, 2) & _digits(text, 4, 2) & _digits(text, 7, 4)
    time_ok = _digits(text, 12, 2) & _digits(text, 15, 2)
    year, month, day = _number(text, 7, 4), _number(text, 4, 2), _number(text, 1, 2)
    zero = F.lit(0)
    return (
        F.when(
            (F.length(text) == 10) & date_ok,
            F.try_make_timestamp_ntz(year, month, day, zero, zero, zero),
        )
        .when(
            (F.length(text) >= 16) & date_ok & time_ok,
            F.try_make_timestamp_ntz(
                year, month, day, _number(text, 12, 2), _number(text, 15, 2), zero
            ),
        )
        .cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole elapsed seconds from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    return (end - start).cast("interval second").cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Fractional days from ``start`` to ``end``, taken on whole seconds."""
    return seconds_between(start, end) / F.lit(SECONDS_PER_DAY)


def month_label(ts: Column) -> Column:
    """``YYYY-MM`` text of a timestamp; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(ts.cast("date"), "month")


def month_index(month: Column) -> Column:
    """``year * 12 + month``: calendar months differ by a plain subtraction."""
    return F.year(month) * 12 + F.month(month)
