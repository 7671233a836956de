"""Insert-if-absent guards.

A guard drops batch rows whose key is already stored. Keys compare with plain equality, so
a NULL key never matches and its row passes, as in SQL ``NOT EXISTS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing(batch: DataFrame, stored: DataFrame, on: Sequence[str] | dict[str, str],
            null_safe: Sequence[str] = (), prune: bool = False) -> DataFrame:
    """Rows of ``batch`` whose key has no equal in ``stored``.

    ``on`` lists shared column names or maps batch columns to stored columns. Only the key
    columns of ``stored`` are read, de-duplicated before the shuffle. In ``null_safe`` columns
    two NULLs count as equal.

    ``prune`` first drops stored keys that the batch doesn't have. Spark broadcasts the keys of a
    small batch for it, or turns them into a Bloom filter, so that hardly any stored row is
    shuffled. The batch is read twice then and should be materialised.
    """
    pairs = dict(on) if isinstance(on, dict) else {c: c for c in on}
    keys = stored.select(*[F.col(s).alias(f"__g_{b}") for b, s in pairs.items()])
    if prune:
        wanted = batch.select(*[F.col(b).alias(f"__w_{b}") for b in pairs])
        same = [F.col(f"__g_{b}").eqNullSafe(F.col(f"__w_{b}")) if b in null_safe
                else F.col(f"__g_{b}") == F.col(f"__w_{b}") for b in pairs]
        keys = keys.join(wanted, same, "left_semi")
    keys = keys.distinct()
    cond = None
    for b in pairs:
        stored_key = keys[f"__g_{b}"]
        term = batch[b].eqNullSafe(stored_key) if b in null_safe else batch[b] == stored_key
        cond = term if cond is None else cond & term
    return batch.join(keys, cond, "left_anti")


def if_empty(batch: DataFrame, target: DataFrame) -> DataFrame:
    """The whole batch when ``target`` has no row, else an empty batch."""
    if target.isEmpty():
        return batch
    return batch.limit(0)
