"""Resolving business names to stored ids.

A lookup is a left join on name keys. Rows with a NULL key can never match, so they bypass
the join instead of piling up in the one shuffle partition that NULL hashes to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(batch: DataFrame, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
    """``batch`` left-joined to ``dimension`` on ``on``; unmatched rows carry NULLs.

    Every match gives a row, so a key that matches several dimension rows multiplies the
    batch row, as SQL does.
    """
    has_null = F.lit(False)
    for k in on:
        has_null = has_null | F.col(k).isNull()
    extra = [c for c in dimension.columns if c not in on]
    joined = batch.filter(~has_null).join(dimension, list(on), "left")
    bypass = batch.filter(has_null).select(
        "*", *[F.lit(None).cast(dimension.schema[c].dataType).alias(c) for c in extra])
    return joined.unionByName(bypass)


# Marks rows for which a strict lookup found several matches.
SEVERAL = "several_matches"


def single_lookup(batch: DataFrame, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
    """``left_lookup`` that never multiplies rows: several matches set ``several_matches``.

    The mark stays through further strict lookups. The columns taken from ``dimension`` are
    meaningful only where it is false. ``dimension`` is reduced to one row per key first, so a
    popular name costs no more than a rare one.
    """
    others = [c for c in dimension.columns if c not in on]
    per_key = dimension.groupBy(*on).agg(*[F.min(c).alias(c) for c in others],
                                         (F.count(F.lit(1)) > 1).alias("__several"))
    found = left_lookup(batch, per_key, on)
    before = F.col(SEVERAL) if SEVERAL in batch.columns else F.lit(False)
    return found.withColumn(SEVERAL, before | F.coalesce("__several", F.lit(False))).drop("__several")


def match_counts(batch: DataFrame, dimension: DataFrame, on: Sequence[str], id_column: str,
                 prefix: str) -> DataFrame:
    """Adds ``<prefix>_matches`` and ``<prefix>_id`` (the id when exactly one row matches).

    The dimension is reduced to one row per key before the join, so the batch never fans out.
    """
    per_key = dimension.groupBy(*on).agg(
        F.count(F.lit(1)).alias(f"{prefix}_matches"),
        F.min(id_column).alias(f"{prefix}_id"))
    out = left_lookup(batch, per_key, on)
    return (out.withColumn(f"{prefix}_matches", F.coalesce(F.col(f"{prefix}_matches"), F.lit(0)))
            .withColumn(f"{prefix}_id", F.when(F.col(f"{prefix}_matches") == 1, F.col(f"{prefix}_id"))))
