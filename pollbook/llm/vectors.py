"""Near-duplicate embeddings by a pivot-permutation index.

Each vector is described by its ``NEAREST`` closest reference vectors (pivots), in order.
Close vectors see much the same pivots, so a candidate pair must share at least ``SHARED`` of
them. Inverted lists, one for each label and pivot, bring such pairs together; a list is cut
into blocks that meet two by two, so no task holds a whole list. Candidates are then verified
by their cosine in double precision.

Two sets of NEAREST pivots that share SHARED of them have one in common among the first
NEAREST - SHARED + 1 of each, taken in one fixed order. Only those are listed. Equal vectors
count as one, with their number, and a block reports links per vector, not pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollbook.operators.components import connected_components
from pollbook.session import checkpoint_folder

PIVOTS = 128
CANDIDATES = 4096  # vectors that pivots are chosen from
APART = 0.7  # cosine that two pivots stay below
NEAREST = 8
SHARED = 4
BLOCK = 1500


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _usable(vector: str = "embedding") -> F.Column:
    """No NULL and non-finite components, and not all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & sound & F.exists(vector, lambda x: x != 0)


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """At most ``pivots`` vectors that lie apart, taken from distinct ones in the order of their hashes.

    A large group of near copies gets one pivot or few. Were there many, noise alone would
    decide which of them are nearest, and close vectors would share too few.
    """
    rows = (vectors.select("embedding").distinct().orderBy(F.xxhash64("embedding"))
            .limit(max(pivots, CANDIDATES)).toPandas())
    if not len(rows):
        return np.zeros((0, 0))
    candidates, chosen = _unit(rows["embedding"]), []
    closest = np.full(len(candidates), -1.0)
    while len(chosen) < pivots and (closest < APART).any():
        chosen.append(int(np.argmax(closest < APART)))
        closest = np.maximum(closest, candidates @ candidates[chosen[-1]])
        closest[chosen[-1]] = 1.0
    return candidates[chosen]


def linked_vectors(distinct: DataFrame, threshold: float, pivots: int = PIVOTS) -> DataFrame:
    """(a, b, n): per block, vector a has n links and belongs with b; one row for each vector at least.

    ``distinct`` has id, label, embedding, and copies: how many rows have this vector.
    """
    references = choose_pivots(distinct, pivots)

    @F.pandas_udf("array<int>")
    def describe(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.argsort(-(_unit(vectors) @ references.T), axis=1, kind="stable")[:, :NEAREST].astype(np.int32)))

    seen = distinct.withColumn("near", describe("embedding"))
    # With few pivots all are nearest, and all are shared.
    listed = F.slice(F.array_sort("near"), 1, NEAREST - SHARED + 1)
    postings = seen.withColumn("pivot", F.explode(listed)).checkpoint()
    lists = (postings.groupBy("label", "pivot").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
             .select("label", "pivot", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = (postings.join(lists, ["label", "pivot"]).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("label", "pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                   "own", "id", "copies", "near", "embedding"))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        pivot, across = group["pivot"].iat[0], group["i"].iat[0] != group["j"].iat[0]
        ids, x = group["id"].to_numpy(), _unit(group["embedding"])
        has = np.zeros((len(ids), len(references)), dtype=np.float32)
        near = np.stack(group["near"])
        np.put_along_axis(has, near, 1, axis=1)
        linked = has @ has.T >= min(SHARED, near.shape[1])  # counts of shared pivots
        linked &= has[:, :pivot] @ has[:, :pivot].T == 0  # pairs that an earlier list has seen
        linked &= x @ x.T >= threshold
        np.fill_diagonal(linked, False)
        if across:  # pairs within a block meet in the block's own group
            side = group["own"].to_numpy()
            linked &= side[:, None] != side
        links = linked @ group["copies"].to_numpy(dtype=np.float64)
        found = np.nonzero(links)[0]
        label = ids.copy()
        far = np.iinfo(np.int64).max
        while True:  # the smallest id that links reach inside this group
            low = label.copy()
            low[found] = np.minimum(label[found], np.where(linked[found], label, far).min(axis=1))
            if (low == label).all():
                break
            label = low
        return pd.DataFrame({"a": ids[found], "b": label[found], "n": links[found].astype(np.int64)})

    return met.groupBy("label", "pivot", "i", "j").applyInPandas(verify, "a long, b long, n long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    Vectors link when their labels are equal and their cosine reaches ``threshold``. Rows
    without a label or a usable vector (NULL, zero, of non-finite parts) link with nothing.
    component_id is the smallest vec_id that links reach; n_links counts the rows linked
    directly. Repeated rows count each; all vectors must have the same length. Other columns
    are ignored, and an empty table gives an empty result.
    """
    checkpoint_folder(vectors.sparkSession)
    usable = _usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "label", "embedding").withColumn("key", F.when(usable, F.xxhash64("embedding")))
    distinct = (rows.filter("key IS NOT NULL").groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("key").alias("key")).checkpoint())
    found = linked_vectors(distinct, threshold).checkpoint()
    links = found.groupBy("a").agg(F.sum("n").alias("n"))
    parts = connected_components(found, "a", "b")
    classes = (distinct.join(links, F.col("id") == F.col("a"), "left").join(parts, F.col("id") == F.col("node"), "left")
               .select("label", "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    out = rows.select("vec_id", "label", "key").join(classes, ["label", "key"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
