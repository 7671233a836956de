"""Mixes of made-up documents: targets, repeats, and the text that comes out."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pollbook.llm import mixing


def test_targets_stop_at_three_times_a_source(spark):
    # Weights 1, 2, 3, 1: the small sources fill up and leave the rest to the others.
    rows = [("a", 6000), ("b", 10), ("c", 300), (None, 1000)]
    sources = spark.createDataFrame(rows, "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    # b and c fill up at once; the 6380 words left would give the unnamed source 3190, so it fills up too.
    assert found == {"a": 3380, "b": 30, "c": 900, None: 3000}


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutation_meets_every_number_once(spark, size):
    at = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(5)).alias("at"))
    assert sorted(r.at for r in at.collect()) == list(range(size))


def test_mix_meets_its_targets(make_docs):
    rnd = random.Random(2)
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(rnd.choice([1, 5, 60, 400])))) for i in range(300)]
    docs = make_docs(rows, sources=["web", "web", "books", None, "web", "news"])
    mix = mixing.mix_documents(docs, block_words=16, shard_blocks=64)
    taken = mix.taken().collect()
    assert len(taken) == docs.count()
    by_source = {}
    for r in taken:
        assert r.taken <= 3 * r.size
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    assert len(by_source) == 4 and all(abs(sum(t) - target) <= 16 for (_, target), t in by_source.items())
    assert sum(target for _, target in by_source) == pytest.approx(sum(r.size for r in taken))
    # The written blocks hold exactly the words that the plan counts, in the order of their documents.
    blocks = [r.text.split(" ") for r in mix.blocks(docs).collect()]
    assert max(map(len, blocks)) == 16 and mix.pieces.select("shard").distinct().count() > 5
    words = Counter(w for b in blocks for w in b)
    assert sum(words.values()) == sum(r.taken for r in taken)
    assert max(n for w, n in words.items() if w.startswith("w")) <= 3
    for b in blocks:
        for v, w in zip(b, b[1:]):
            if v.split("_")[0] == w.split("_")[0] and v.startswith("w"):
                assert int(w.split("_")[1]) == int(v.split("_")[1]) + 1
    again = mixing.mix_documents(docs.repartition(7), block_words=16, shard_blocks=64).taken()
    assert sorted(map(repr, again.collect())) == sorted(map(repr, taken))


def test_mix_without_words(make_docs):
    docs = make_docs([]).filter("doc_id < 904")
    assert [r.taken for r in mixing.mix_documents(docs).taken().collect()] == [0, 0, 0]
    assert mixing.mix_documents(docs.limit(0)).taken().count() == 0
