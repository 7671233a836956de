"""Connected components of a link table, however long its chains are.

Alternating large-star and small-star steps: each node hands its larger neighbours, then its
smaller ones, to the smallest node it knows. Chains shrink by a constant factor a round, so
the number of rounds grows with the logarithm of the longest chain and needs no cap. Every
step is a map-side-combined minimum and a join on the node; a hub with many links sends rows,
never pairs of its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollbook.session import checkpoint_folder


def _attach(edges: DataFrame, keep, with_self: bool) -> DataFrame:
    """Link neighbours v of u (where ``keep``) to the smallest of u and its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = edges.filter(keep).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if with_self:
        moved = moved.union(smallest.select("u", F.col("m").alias("v")))
    return moved.filter("u <> v").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that a link names; component is its smallest node.

    ``a`` and ``b`` are integer columns. Links of a node to itself and links with a NULL end
    are ignored. Each round is written to the checkpoint folder, so a lost executor costs one
    round at most.
    """
    checkpoint_folder(links.sparkSession)
    edges = (links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    state = None
    while True:
        total = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(total) == state or total[0] == 0:
            break
        state = tuple(total)
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _attach(both, F.col("v") > F.col("u"), False)
        edges = _attach(large, F.lit(True), True).checkpoint()
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
