"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed. Of each window of ``WINDOW`` neighbouring hashes the
smallest is kept with its position, the rightmost on a tie. Two texts that share a run of
GRAM + WINDOW - 1 words therefore share a fingerprint, and shorter matches than GRAM words
never count. All of it is column expressions over one text: no shuffle, no size limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 2
WINDOW = 4


def with_fingerprints(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Adds, for each new column name in ``texts``, the fingerprints of the text column it maps to.

    A fingerprint is a struct of hash and at, the position of its first word. A text of fewer
    than GRAM words has one hash of all its words; NULL and blank texts have none.
    """
    words = {f"__words_{n}": F.filter(F.split(F.coalesce(F.col(c), F.lit("")), r"\s+"), lambda w: w != "")
             for n, c in texts.items()}
    hashes = {f"__hashes_{n}": _hashes(f"__words_{n}") for n in texts}
    chosen = {n: _minima(f"__hashes_{n}") for n in texts}
    return (df.withColumns(words).withColumns(hashes).drop(*words).withColumns(chosen).drop(*hashes))


def _hashes(words: str) -> Column:
    gram = lambda i: F.xxhash64(*[F.get(F.col(words), i + n) for n in range(GRAM)])
    last = F.greatest(F.size(words) - GRAM, F.lit(0))
    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), gram)).otherwise(F.array().cast("array<bigint>"))


def _minima(hashes: str) -> Column:
    """A hash is the minimum of some window if enough neighbours on both sides are larger."""
    at = lambda i: F.when(i >= 0, F.get(F.col(hashes), i))

    def reach(h: Column, i: Column, side: int) -> Column:
        # On its left a tie loses, on its right it wins.
        beaten = [F.coalesce(at(i + side * n) > h if side > 0 else at(i - n) >= h, F.lit(False)) for n in range(1, WINDOW)]
        return reduce(lambda inner, b: F.when(b, inner + 1).otherwise(0), reversed(beaten), F.lit(0))

    needed = F.least(F.lit(WINDOW), F.size(hashes)) - 1
    marked = F.transform(hashes, lambda h, i: F.when(reach(h, i, -1) + reach(h, i, 1) >= needed,
                                                     F.struct(h.alias("hash"), i.alias("at"))))
    return F.filter(marked, lambda m: m.isNotNull())


def likeness(a: str, b: str) -> Column:
    """Share of common hashes among all hashes of two fingerprint columns; 1 if both are empty."""
    x, y = F.col(f"{a}.hash"), F.col(f"{b}.hash")
    union = F.size(F.array_union(x, y))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(x, y)) / union)


def digest(fingerprint: str) -> Column:
    """A short text that is equal for equal fingerprints, positions included."""
    return F.sha2(F.array_join(F.transform(fingerprint, lambda m: F.concat_ws(":", m["hash"], m["at"])), ","), 256)
