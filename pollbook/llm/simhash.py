"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; a bit is set if over half of the document's shingle hashes set it.
Two fingerprints link when at most two bits differ, and linked documents form components.

The search never compares all pairs:

1. Equal fingerprints collapse to one row that keeps its smallest document id.
2. The pivot table holds the Hamming distances of each quarter of a fingerprint to many
   reference patterns. Two differing bits touch at most two quarters, so a linked pair has
   equal distances in at least two. These equal parts are the join keys.
3. Pairs that meet are discarded if any pivot distance differs by more than two, and the
   survivors are verified on the fingerprints.
4. Keys shared by more than ``PAIRED`` fingerprints (thousands of near copies) are not paired.
   Their fingerprints meet instead at every fingerprint one bit away: two fingerprints differ
   in at most two bits exactly if they have such a neighbour in common. This finds the same
   links with a fixed number of rows per fingerprint.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollbook.llm.rows import row_id, text_hash, whole_text
from pollbook.operators.components import connected_components
from pollbook.session import checkpoint_folder

MAX_BITS = 2
QUARTERS = 4
PIVOTS = 12
PAIRED = 32
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of one text; texts without words have fingerprint zero."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(g, _SEED) for g in grams], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        ones += np.unpackbits(hashes[at:at + _CHUNK].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_key (tells rows with one id apart) and fingerprint of every row."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", text_hash().alias("text_key"), of(whole_text()).alias("fingerprint"))


def _patterns() -> list[int]:
    """Reference patterns of 16 bits, drawn by hashing their number."""
    return [xxhash.xxh64_intdigest(str(i), _SEED) & 0xFFFF for i in range(PIVOTS)]


def pivot_distances(quarter: int) -> Column:
    """Distances (0 to 16) of one quarter to each reference, five bits apiece in one long."""
    part = F.shiftrightunsigned("fingerprint", 16 * quarter).bitwiseAND(F.lit(0xFFFF))
    packed = F.lit(0).cast("long")
    for i, pattern in enumerate(_patterns()):
        packed = packed + F.shiftleft(F.bit_count(part.bitwiseXOR(F.lit(pattern))).cast("long"), 5 * i)
    return packed


def _coordinates_agree(quarter: int) -> Column:
    """No pivot distance of this quarter differs by more than MAX_BITS."""
    a, b = F.col(f"a.d{quarter}"), F.col(f"b.d{quarter}")
    apart = [F.abs(F.shiftright(a, 5 * i).bitwiseAND(F.lit(31)) - F.shiftright(b, 5 * i).bitwiseAND(F.lit(31)))
             for i in range(PIVOTS)]
    return F.greatest(*apart) <= MAX_BITS


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within MAX_BITS.

    ``distinct`` has fingerprint and id. The links join the same components as all such pairs.
    """
    table = distinct.select("id", "fingerprint", *[pivot_distances(q).alias(f"d{q}") for q in range(QUARTERS)])
    pairs = [F.struct(F.lit(n).alias("n"), F.col(f"d{p}").alias("p"), F.col(f"d{q}").alias("q"))
             for n, (p, q) in enumerate(combinations(range(QUARTERS), 2))]
    keyed = table.withColumn("key", F.explode(F.array(*[F.xxhash64(x) for x in pairs])))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    keyed = keyed.join(shared, "key").checkpoint()

    few = keyed.filter(F.col("n") <= PAIRED)
    found = (few.alias("a").join(few.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")))
             .filter(reduce(Column.__and__, [_coordinates_agree(q) for q in range(QUARTERS)]))
             .filter(F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= MAX_BITS)
             .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))

    many = keyed.filter(F.col("n") > PAIRED).select("id", "fingerprint").distinct()
    steps = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    near = many.select("id", F.explode(F.transform(steps, lambda s: F.col("fingerprint").bitwiseXOR(s))).alias("near"))
    # At most 65 distinct fingerprints lie one bit from any point, so these groups stay small.
    met = (near.groupBy("near").agg(F.min("id").alias("a"), F.collect_list("id").alias("all"))
           .filter(F.size("all") > 1).select("a", F.explode("all").alias("b")).filter("a <> b"))
    return found.union(met).distinct()


def _grouped(docs: DataFrame, shingle: int) -> DataFrame:
    """The columns of near_duplicates, and ``group``: the smallest fingerprint reachable over links."""
    checkpoint_folder(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).filter("first IS NOT NULL")
                .withColumn("id", F.col("fingerprint")).checkpoint())
    parts = connected_components(fingerprint_links(distinct), "a", "b")
    members = (distinct.join(parts, distinct["id"] == parts["node"], "left")
               .select("fingerprint", "first", F.coalesce("component", "id").alias("group")))
    named = members.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(members.join(named, "group").drop("first"), "fingerprint", "left")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_key, fingerprint and component_id of every row of ``docs``.

    component_id is the smallest doc_id reachable over links. A NULL text counts as empty, and
    all texts without words share fingerprint zero. Rows without a doc_id get a component only
    through rows that have one. An empty table gives an empty result. Other columns are ignored.
    """
    return _grouped(docs, shingle).select("doc_id", "text_key", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest doc_id.

    Of rows without a doc_id, one for each fingerprint stays if no document with an id shares
    it. Rows that repeat a kept doc_id are merged into one if they are near copies. All columns are returned.
    """
    found = _grouped(docs, shingle)
    kept = (found.filter("doc_id = component_id OR component_id IS NULL")
            .groupBy("doc_id", "group", F.when(F.col("doc_id").isNull(), F.col("fingerprint")))
            .agg(F.min("text_key").alias("key")).select(row_id().alias("id"), "key"))
    rows = docs.select(F.struct("*").alias("row"), row_id().alias("id"), text_hash().alias("key"))
    return rows.join(kept, ["id", "key"], "left_semi").dropDuplicates(["id", "key"]).select("row.*")
