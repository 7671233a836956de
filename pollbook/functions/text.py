"""Text cleaning and case-insensitive name keys.

Names sent by the feeds differ in letter case and carry stray outer spaces. Two names are
the same when their trimmed, upper-cased forms are equal; upper-casing is Unicode-aware
(``ß`` becomes ``SS``), which Spark's ``upper`` already does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a text value.
OUTER_WHITESPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """The value without outer white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(OUTER_WHITESPACE))


def name_key(c: str | Column) -> Column:
    """The matching key of a name: trimmed and upper-cased."""
    return F.upper(clean(c))


def text_length(c: str | Column) -> Column:
    """Length in characters after trimming."""
    return F.char_length(clean(c))


def too_long(c: str | Column, limit: int) -> Column:
    """True when the trimmed value has more than ``limit`` characters; NULL is not too long."""
    return F.coalesce(text_length(c) > F.lit(limit), F.lit(False))


def is_blank(c: str | Column) -> Column:
    """True for NULL or for text that is empty after trimming."""
    return _col(c).isNull() | (clean(c) == F.lit(""))
