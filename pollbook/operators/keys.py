"""Surrogate keys and in-batch de-duplication.

``assign_ids`` numbers new rows without gaps in a total order, continuing from the largest
stored id. A global ``row_number`` would run in one task, so the rows are range-partitioned
on the order, numbered within their partition, materialised, and shifted by the row count of
all earlier partitions (a table with one row per partition).

``first_per_key`` keeps, per key, the row with the lowest order value. It is a ``min`` over
a struct, so Spark combines map-side before the shuffle and a hot key costs no more than a
cold one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW = "__row"
_PART = "__part"
_OFFSET = "__offset"
_FIRST = "__first"

# Bits of monotonically_increasing_id that hold the row number within a partition.
_ROW_BITS = 33


def assign_ids(df: DataFrame, id_column: str, order_by: Sequence[str], start: int,
               materialise: Callable[[DataFrame, str], DataFrame],
               partitions: int | None = None) -> DataFrame:
    """Add ``id_column`` = start + 1, start + 2, ... following ``order_by`` (a total order).

    ``materialise`` writes a DataFrame to reliable storage and reads it back; it fixes the
    partition numbering so that a retried task can never renumber rows.
    """
    cols = [F.col(c) for c in order_by]
    # Without an explicit count, adaptive execution may merge neighbouring ranges of the
    # shuffle; merged partitions stay contiguous, so the numbering stays ordered.
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    tagged = ranged.sortWithinPartitions(*cols).withColumn(_ROW, F.monotonically_increasing_id())
    tagged = materialise(tagged, f"ids-{id_column}")
    part = F.shiftright(F.col(_ROW), _ROW_BITS)
    counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a single-task window over this table is cheap.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    numbered = tagged.join(F.broadcast(offsets), part == F.col(_PART))
    local = F.col(_ROW) - F.shiftleft(F.col(_PART), _ROW_BITS)
    return (numbered.withColumn(id_column, (F.lit(start) + F.col(_OFFSET) + local + 1).cast("long"))
            .drop(_ROW, _PART, _OFFSET))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  keep_null_keys: bool = True) -> DataFrame:
    """Per non-NULL key, the row with the lowest ``order_by``; NULL-key rows pass unchanged."""
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    best = first_per_group(df.filter(~has_null), keys, order_by)
    if not keep_null_keys:
        return best
    return best.unionByName(df.filter(has_null))


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Per key, the row with the lowest ``order_by``; NULLs form one group, as in SQL grouping."""
    others = [c for c in df.columns if c not in keys and c not in order_by]
    return (df.groupBy(*keys)
            .agg(F.min(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in others]))
                 .alias(_FIRST))
            .select(*keys, *[F.col(f"{_FIRST}.{c}").alias(c) for c in (*order_by, *others)])
            .select(*df.columns))
