"""Finds licence notices in texts and names the licence family.

A paragraph is a line, or a run of lines without a blank one between. It is classified by a sparse logistic regression over its word pairs, trained on
licence notices and on plain paragraphs of the corpus. The class "none" competes with the
families, and a family counts only above a probability that no held-out plain paragraph
reaches; among those are paragraphs that speak of licences without being a notice. Each prediction
must then be confirmed by its templates: most word pairs of one known notice have to stand in the
paragraph.

A paragraph that misses so few pairs of a notice holds at least one of a few telling words. Texts and
paragraphs without any of them are passed over, which changes no result. Only word pairs with a
weight or in a template matter, so the rest meets them in a broadcast join.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollbook.llm.rows import literal_rows, row_id, text_hash, whole_text

# Common notices and opening clauses of well-known licences.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The software is provided as is, without warranty of any kind, express or implied",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an as is basis",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "either version 2 of the License, or (at your option) any later version",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work",
    ],
}
FAMILIES = sorted(NOTICES)
PLAIN_PARAGRAPHS = 3000
CONFIRMED = 0.7  # share of a notice's word pairs that the paragraph must hold
VARIANTS = 12  # altered copies of each notice to train on

# Repeats are possessive: they never give back what they matched, so long ones need no stack.
_WORD = r"[\p{L}\p{N}]+(?:[-.][\p{L}\p{N}]+)*+"
_BLANK_LINES = r"\n(?:[ \t\r]*+\n)++"
# Too common to tell a notice from other English text.
_COMMON = {"the", "this", "that", "with", "under", "and", "any", "are", "is", "of", "to", "in", "or", "by", "not", "may", "you", "it", "all", "for", "at", "as", "on", "an", "be", "can", "has", "from", "work", "following"}


def telling_words() -> list[str]:
    """Words of which every confirmed paragraph has one.

    For each notice, uncommon words are taken until the pairs without any of them are too few to
    confirm it.
    """
    found: set[str] = set()
    for notice in (n for family in FAMILIES for n in NOTICES[family]):
        words = re.findall(r"[^\W_]+(?:[-.][^\W_]+)*", notice.lower())
        pairs = set(zip(words, words[1:]))
        while len(left := [p for p in pairs if not found & set(p)]) >= CONFIRMED * len(pairs):
            often = Counter(w for p in left for w in set(p))
            found.add(max(often, key=lambda w: (w not in _COMMON, often[w], w)))
    return sorted(found)


def _telling(text: Column) -> Column:
    return text.rlike(r"(?iu)(?<![\p{L}\p{N}])(?:" + "|".join(map(re.escape, telling_words())) + r")(?![\p{L}\p{N}])")


def word_pairs(text: Column) -> Column:
    """Neighbouring words in lower case; hyphens and inner points belong to a word."""
    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))
    return F.when(F.size(words) > 1, F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                                                lambda a, b: F.concat_ws(" ", a, b))).otherwise(F.array().cast("array<string>"))


def _paragraphs(docs: DataFrame) -> DataFrame:
    """(id, key, paragraph, wrapped, text): lines, and runs of lines without a blank one between, with a telling word.

    A notice may fill one line or be wrapped over several. ``paragraph`` is the number of the first line.
    """
    docs = docs.filter(_telling(whole_text()))
    blank = r"^[ \t\r]*$"
    parts = docs.select(row_id().alias("id"), text_hash().alias("key"), F.split(whole_text(), r"\n").alias("lines"),
                        F.filter(F.split(whole_text(), _BLANK_LINES), lambda x: ~x.rlike(r"^[ \t\r\n]*$")).alias("runs"))
    opens = F.filter(F.transform("lines", lambda x, i: F.when(
        ~x.rlike(blank) & F.coalesce(F.get("lines", i - 1).rlike(blank), F.lit(True)), i)), lambda i: i.isNotNull())
    runs = F.filter(F.zip_with(opens, "runs", lambda i, x: F.struct(i.alias("paragraph"), F.lit(True).alias("wrapped"), x.alias("text"))),
                    lambda r: r["text"].contains("\n"))
    single = F.transform("lines", lambda x, i: F.struct(i.alias("paragraph"), F.lit(False).alias("wrapped"), x.alias("text")))
    return parts.select("id", "key", F.inline(F.filter(F.concat(single, runs), lambda p: _telling(p["text"]))))


def _smallest(texts: DataFrame, most: int) -> DataFrame:
    """(order, text): at most ``most`` distinct texts, those with the smallest hashes."""
    texts = texts.select(F.xxhash64("text").alias("order"), "text")
    chosen = texts.select("order").distinct().orderBy("order").limit(most)
    return texts.join(F.broadcast(chosen), "order").distinct()


def train(docs: DataFrame, plain: int = PLAIN_PARAGRAPHS) -> tuple[DataFrame, list[float], float]:
    """Weights (pair, w: one per class), intercepts, and the least probability of a family.

    Notices are trained with altered copies, in which words are missing. Plain paragraphs are at
    most ``plain`` distinct lines of the corpus, chosen by hash, and as many paragraphs with a telling
    word that holds no notice. A fifth of them is kept out of training to calibrate.
    """
    spark = docs.sparkSession
    notices = literal_rows(spark, [{"text": n, "label": i + 1} for i, f in enumerate(FAMILIES) for n in NOTICES[f]],
                           "text: string, label: double")
    words = F.split("text", " ")
    # A short notice differs from those of other families in a word or two, so it stays as it is.
    copies = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(VARIANTS)), lambda c: F.array_join(F.filter(
        words, lambda w, i: (c == 0) | (F.size(words) < 10) | (F.pmod(F.xxhash64(w, i, c), F.lit(8)) > 0)), " ")))
    notices = notices.withColumn("copies", copies).select(
        F.explode("copies").alias("text"), "label", (20.0 / F.size("copies")).alias("weight"))
    chosen = _smallest(docs.select(whole_text().alias("text")), plain)
    lines = chosen.select(F.explode(F.split("text", r"\n")).alias("text")).filter("text <> ''")
    templates = F.array(*[F.array_distinct(word_pairs(F.lit(n))) for f in FAMILIES for n in NOTICES[f]])
    hard = (_smallest(_paragraphs(docs).select("text"), plain).withColumn("pairs", word_pairs(F.col("text")))
            .filter(~F.exists(templates, lambda n: F.size(F.array_intersect("pairs", n)) >= CONFIRMED * F.size(n))).select("order", "text"))
    parts = (_smallest(lines, plain).unionByName(hard).distinct()
             .select("text", F.lit(0.0).alias("label"), F.lit(1.0).alias("weight"), (F.pmod("order", F.lit(5)) == 0).alias("held")))
    rows = (notices.withColumn("held", F.lit(False)).unionByName(parts)
            .withColumn("pairs", F.array_distinct(word_pairs(F.col("text")))).select("label", "weight", "held", "pairs").checkpoint())
    vectors = CountVectorizer(inputCol="pairs", outputCol="features", binary=True, vocabSize=20_000).fit(rows.filter("label > 0"))
    data = vectors.transform(rows)
    model = LogisticRegression(family="multinomial", regParam=2e-3, elasticNetParam=0.5, maxIter=60,
                               weightCol="weight").fit(data.filter("NOT held"))
    matrix = model.coefficientMatrix.toArray()
    pairs = [{"pair": p, "w": [round(float(x), 5) for x in matrix[:, i]]} for i, p in enumerate(vectors.vocabulary)]
    weights = literal_rows(spark, pairs, "pair: string, w: array<double>")
    intercepts = [float(x) for x in model.interceptVector]
    held = (data.filter("held").select(F.posexplode("pairs").alias("at", "pair"), F.monotonically_increasing_id().alias("row"))
            .join(F.broadcast(weights), "pair").groupBy("row").agg(*_sums(len(intercepts))))
    worst = held.agg(F.max(_best(intercepts)["p"])).first()[0]
    return weights, intercepts, max(0.5, min(0.95, worst or 0.0))


def _sums(classes: int) -> list[Column]:
    return [F.sum(F.get("w", F.lit(i))).alias(f"s{i}") for i in range(classes)]


def _best(intercepts: list[float]) -> Column:
    """The likeliest family and its probability."""
    odds = [F.exp(F.col(f"s{i}") + b) for i, b in enumerate(intercepts)]
    total = reduce(Column.__add__, odds)
    return F.array_max(F.array(*[F.struct((o / total).alias("p"), F.lit(i - 1).alias("family")) for i, o in enumerate(odds) if i]))


def find_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, licenses (sorted names of families) and notices (paragraph number, family, probability).

    Every row of ``docs`` is returned; without a notice both lists are empty, as for NULL and
    empty texts. Rows equal in doc_id and text get the same result. Other columns are ignored.
    """
    weights, intercepts, least = train(docs)
    found = (_paragraphs(docs).select("id", "key", "paragraph", "wrapped", F.explode(F.array_distinct(word_pairs(F.col("text")))).alias("pair"))
             .join(F.broadcast(weights), "pair").groupBy("id", "key", "paragraph", "wrapped")
             .agg(*_sums(len(intercepts)), F.collect_set("pair").alias("seen")))
    known = literal_rows(docs.sparkSession, [{"family": i, "text": n} for i, f in enumerate(FAMILIES) for n in NOTICES[f]],
                         "family: int, text: string").select("family", F.array_distinct(word_pairs(F.col("text"))).alias("notice"))
    named = found.select("id", "key", "paragraph", "seen", F.inline(F.array(_best(intercepts)))).filter(F.col("p") >= least)
    confirmed = (named.join(F.broadcast(known), "family")
                 .filter(F.size(F.array_intersect("seen", "notice")) >= CONFIRMED * F.size("notice"))
                 .groupBy("id", "key", "paragraph", "family").agg(F.max("p").alias("p"))
                 .select("id", "key", F.struct("paragraph", F.get(F.array(*[F.lit(f) for f in FAMILIES]), F.col("family")).alias("family"),
                                               F.round("p", 4).alias("probability")).alias("notice")))
    by_doc = confirmed.groupBy("id", "key").agg(F.array_sort(F.collect_set("notice")).alias("notices"))
    rows = docs.select("doc_id", row_id().alias("id"), text_hash().alias("key"))
    none = F.array().cast("array<struct<paragraph:int,family:string,probability:double>>")
    return (rows.join(by_doc, ["id", "key"], "left").withColumn("notices", F.coalesce("notices", none))
            .select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("licenses"), "notices"))
