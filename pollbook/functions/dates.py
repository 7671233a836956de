"""Strict parsing of date and time text.

A date is year-month-day with a four-digit year and a one- or two-digit month and day,
naming a real calendar day (``2015-7-9`` is valid, ``2015-02-30`` and ``31/12/1990`` are
not). A time is such a date, one space and a 24-hour ``H:mm`` or ``H:mm:ss``. Times carry no
time zone and parse straight to ``timestamp_ntz``, so the session zone never shifts them.
Anything else parses to NULL, which callers report as a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollbook.functions.text import clean

DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})(?::(\d{2}))?$"


def parse_date(c: str | Column) -> Column:
    """Parsed date of year-month-day text, or NULL when the text is not a real day."""
    t = clean(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def parse_time(c: str | Column) -> Column:
    """Parsed wall-clock time without zone, or NULL when the text is not a valid time."""
    t = clean(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, TIME_PATTERN, i).cast("int")

    seconds = F.when(F.regexp_extract(t, TIME_PATTERN, 6) == "", F.lit(0)).otherwise(part(6))
    valid = t.rlike(TIME_PATTERN) & (part(4) < 24) & (part(5) < 60) & (seconds < 60)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), seconds),
    )
