"""Parsing of money amounts sent as text.

An amount is a plain decimal number with an optional sign and exponent (``23.45``,
``1e3``). Thousands separators, words and empty text are not numbers. Sums are taken over
exact decimals, and over doubles for amounts too large or too fine for them; the stored model column is a 4-byte float, so a stored amount is the float
nearest to the text (131072.01 is stored as 131072.015625).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pollbook.functions.text import clean

AMOUNT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
EXACT = DecimalType(38, 18)
LARGEST, SMALLEST = 1e9, 1e-9  # amounts summed exactly; a hundred billion of them still fit


def is_amount(c: str | Column) -> Column:
    return F.coalesce(clean(c).rlike(AMOUNT_PATTERN), F.lit(False))


def parse_amount(c: str | Column) -> Column:
    """The exact decimal value of an amount, or NULL when the text is not a number or doesn't fit."""
    return F.when(is_amount(c), clean(c).try_cast(EXACT))


def is_positive(c: str | Column) -> Column:
    """Whether the text is an amount above zero, however large or small."""
    return is_amount(c) & F.coalesce(clean(c).rlike(r"^\+?[0.]*[1-9]"), F.lit(False))


def amount_sums(c: str) -> tuple[Column, Column]:
    """Two sums of a text column of amounts, which together are its total.

    Ordinary amounts add up as exact decimals. Others, which that decimal type could not hold,
    are added as doubles, so that none is lost. Both can be summed further.
    """
    t = clean(c)
    double = t.try_cast("double")
    ordinary = (F.abs(double) < LARGEST) & (F.abs(double) >= SMALLEST)
    exact = F.coalesce(F.sum(F.when(ordinary, t.try_cast(EXACT))), F.lit(0).cast(EXACT))
    return exact, F.coalesce(F.sum(F.when(~ordinary, double)), F.lit(0.0))


def total_amount(c: str) -> Column:
    """The sum of a text column of amounts, as a double."""
    exact, rest = amount_sums(c)
    return exact.cast("double") + rest


def amount_as_float(c: str | Column) -> Column:
    """The amount as the nearest 4-byte float, or NULL when the text is not a number."""
    t = clean(c)
    return F.when(is_amount(c), t.try_cast("float"))
