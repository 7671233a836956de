"""Mixes documents of several sources to target weights.

The words of each source are packed into blocks of fixed length. The mix is written in shards. For
each shard, the number of blocks from each source is drawn from a multinomial distribution; what the
draws of all shards miss of a target, or exceed it by, is made up at the end, so that small mixes
meet their targets too. The blocks that a source gives are numbered through; a pseudorandom
permutation of its block numbers says which block each of them is. A source that gives more blocks
than it has starts over with another permutation, so its documents repeat evenly. Blocks and
documents then meet by source and block number.

Nothing depends on chance or on how Spark splits the work: the same documents give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollbook.llm.rows import row_id, text_hash, whole_text
from pollbook.operators.keys import assign_ids
from pollbook.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 256
SHARD_BLOCKS = 16384

_ROUNDS = 24
_TOGETHER = 5000  # rows that are added up in order together
_SLOTS = 20_000  # blocks of the mix that one task looks up


def _written(df: DataFrame, label: str) -> DataFrame:
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _running_total(rows: DataFrame, value: str, group: Sequence[str], part: Column, order: Sequence[str]) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over the earlier rows of the group.

    Rows are ordered by ``part``, then by ``order``. Each part is added up by itself and shifted by
    the totals of the earlier parts, so a large group is no more work for one task than a part.
    """
    rows = rows.withColumn("part", part)
    within = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*group, "part").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(*group, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift"))
    return (rows.withColumn("within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(shifts, [*group, "part"]).withColumn("before", F.col("shift") + F.col("within"))
            .drop("part", "within", "shift"))


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of the numbers from 0 to below ``size``, one for each seed.

    In each round a number and its mirror image change places or stay, as a hash of the larger one
    says. That can be undone, so no two numbers ever meet.
    """
    def turn(x: Column, n: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(n, *seed), size) - x, size)
        return F.when(F.xxhash64(n, F.greatest(x, mirror), *seed) % 2 == 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), turn)


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Adds ``rank`` and ``target`` to (source, source_size): what the mix shall take of each source.

    The sources in code-point order, NULL last, have the ``weights`` in turn and share the total of
    all sizes. No target is above ``most_repeats`` times its source's size; the rest goes to the other
    sources by weight, until none is above.
    """
    numbered = assign_ids(sources.withColumn("unnamed", F.col("source").isNull()), "rank", ["unnamed", "source"], -1, _written)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights)).cast("int"))
    rows = _written(numbered.drop("unnamed").select(
        "*", weight.alias("weight"), (F.col("source_size") * float(most_repeats)).alias("most")), "sources")
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    share, before = 0.0, None  # words for each unit of weight
    while share != before:
        full = F.col("most") <= F.col("weight") * share
        taken, left = rows.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")))).first()
        share, before = max((total - (taken or 0.0)) / left if left else share, share), share
    return rows.select("source", "source_size", "rank", F.least("most", F.col("weight") * share).alias("target"))


def _draws(sources: DataFrame, shard_blocks: int) -> DataFrame:
    """(rank, shard, before, n): how many blocks each shard takes of each source.

    ``before`` counts the source's blocks in earlier shards. Rows without a shard make up for what
    the draws missed of the source's target.
    """
    spark = sources.sparkSession
    total = sources.agg(F.sum("taken_blocks")).first()[0] or 0
    placed = _running_total(sources.select("rank", "taken_blocks"), "taken_blocks", [], F.floor(F.col("rank") / _TOGETHER), ["rank"])
    # A number drawn below the total falls into the share of one source. Sources are listed by the
    # cells that their shares touch, so that draws and shares meet by equality.
    cell = max(total // 4096, 1)
    shares = placed.filter("taken_blocks > 0").select(
        "rank", F.col("before").alias("from"), (F.col("before") + F.col("taken_blocks")).alias("to"))
    shares = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") / cell), F.floor((F.col("to") - 1) / cell))))
    drawn = spark.range(total).select(
        F.floor(F.col("id") / shard_blocks).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(max(total, 1))).alias("draw"))
    counts = (drawn.withColumn("cell", F.floor(F.col("draw") / cell)).join(shares, "cell")
              .filter("draw >= `from` AND draw < `to`").groupBy("rank", "shard").agg(F.count(F.lit(1)).alias("n")))
    counts = _written(counts, "draws")
    in_order = _running_total(counts, "n", ["rank"], F.floor(F.col("shard") / _TOGETHER), ["shard"]).join(
        sources.select("rank", "taken_blocks"), "rank")
    within = in_order.select("rank", "shard", "before", F.least(F.col("n"), F.col("taken_blocks") - F.col("before")).alias("n"))
    missed = (sources.select("rank", "taken_blocks").join(counts.groupBy("rank").agg(F.sum("n").alias("n")), "rank", "left")
              .select("rank", F.lit(None).cast("long").alias("shard"), F.coalesce("n", F.lit(0)).alias("before"),
                      (F.col("taken_blocks") - F.coalesce("n", F.lit(0))).alias("n")))
    return within.unionByName(missed).filter("n > 0")


class Mix:
    """A mix of documents: ``sources`` with their targets, ``documents`` with their sizes, and ``pieces``.

    ``documents`` has one row for each document (doc_id, key, size, rank, first): ``key`` is a hash of the
    text, ``rank`` numbers the source and ``first`` is the document's first word within it. ``pieces`` says
    where each piece of a document lies in the mix: ``rank`` and ``number`` name the block
    and ``shard`` its place in the mix, ``start`` and ``length`` the words of the document; pieces of a block follow each other by ``first``.
    """

    def __init__(self, sources: DataFrame, documents: DataFrame, pieces: DataFrame):
        self.sources, self.documents, self.pieces = sources, documents, pieces

    def taken(self) -> DataFrame:
        """(doc_id, size, source_size, target, taken) of every document; ``taken`` are its words in the mix."""
        place = ["rank", "first", "size"]
        taken = self.pieces.groupBy(*place).agg(F.sum("length").alias("taken"))
        return (self.documents.join(taken, place, "left").join(self.sources, "rank")
                .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))

    def blocks(self, docs: DataFrame) -> DataFrame:
        """(shard, rank, number, text): the mix itself, cut from the documents it was planned for."""
        words = docs.select(row_id().alias("id"), text_hash().alias("key"),
                            F.regexp_extract_all(whole_text(), F.lit(WORD), F.lit(0)).alias("words")).dropDuplicates(["id", "key"])
        texts = self.pieces.withColumn("id", row_id()).join(words, ["id", "key"]).select(
            "shard", "rank", "number", "first", F.slice("words", (F.col("start") + 1).cast("int"), F.col("length").cast("int")).alias("words"))
        in_order = F.array_sort(F.collect_list(F.struct("first", "words")))  # at most a block's words
        return texts.groupBy("shard", "rank", "number").agg(in_order.alias("cut")).select(
            "shard", "rank", "number", F.array_join(F.flatten("cut.words"), " ").alias("text"))


def mix_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS,
                  block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> Mix:
    """Plans a mix as long as all ``docs`` together, of which each source fills its target.

    No document is taken more than ``most_repeats`` times. Documents without words, NULL texts among
    them, are listed and take no part. Rows that are equal are documents of their own. Other columns than
    doc_id, text and source are ignored.
    """
    documents = _written(docs.select("doc_id", "source", row_id().alias("id"), text_hash().alias("key"),
                                     F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size")), "sizes")
    sources = source_targets(documents.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    # The last block of a source may be short, so blocks are counted by their average length.
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = _written(sources.select("*", blocks.alias("blocks"), F.when(F.col("source_size") > 0, F.round(
        F.col("target") * blocks / F.col("source_size"))).otherwise(0).cast("long").alias("taken_blocks")), "targets")

    named = documents.join(sources.select("source", "rank"), documents["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "id", "key", "size", "rank")
    parts = documents.count() // _TOGETHER + 1
    documents = _written(_running_total(named, "size", ["rank"], F.pmod(F.xxhash64("id", "key"), F.lit(parts)), ["id", "key"])
                         .withColumnRenamed("before", "first").drop("id"), "places")

    last = F.col("first") + F.col("size")
    cut = documents.filter("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("first") / block_words), F.floor((last - 1) / block_words))))
    start = F.greatest(F.col("block") * block_words - F.col("first"), F.lit(0))
    cut = cut.select("*", start.alias("start"),
                     (F.least((F.col("block") + 1) * block_words, last) - F.col("first") - start).alias("length"))

    total = sources.agg(F.sum("taken_blocks")).first()[0] or 0
    shards = (total - 1) // shard_blocks + 1 or 1
    # A draw is one short row for thousands of blocks, so the draws are dealt out before they are listed.
    draws = _draws(sources, shard_blocks).repartition(total // _SLOTS + 1, "rank", "shard", "before").withColumn(
        "number", F.explode(F.sequence(F.col("before"), F.col("before") + F.col("n") - 1)))
    number, size = F.col("number"), F.col("blocks")
    slots = draws.join(sources.select("rank", "blocks"), "rank").select(
        "rank", F.coalesce("shard", F.pmod(F.xxhash64("rank", "number"), F.lit(shards))).alias("shard"),
        "number",
        permuted(number % size, size, F.col("rank"), F.floor(number / size)).alias("block"))
    return Mix(sources, documents, slots.join(cut, ["rank", "block"]))
