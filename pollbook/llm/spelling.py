"""Groups the spelling variants of words: words that differ by one letter, led by the most frequent.

Each word is marked with an end sign and written out in all its rotations. Turned so that the edited
letter would stand last, words that differ only there share everything before it: for ``colour``
and ``color`` that is ``r|colo``, in which ``colour`` skips its ``u`` and ``color`` is whole. In the
sorted rotations such words form one range. A range holds at most one word for each letter and a
whole one, however many words there are, and is scanned on its own. Only counts and the best
neighbour of each word leave it, never pairs of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollbook.llm.rows import whole_text
from pollbook.session import run_folder

# Ends each word in its rotations; no word can hold it.
END = "\n"

LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): the runs of Latin letters in all texts, A-Z in lower case, with their number.

    Shorter and rarer words are left out. NULL texts hold no words.
    """
    lowered = F.translate(whole_text(), _UPPER, _LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
    counted = words.filter(F.char_length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.filter(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """(shared, whole, first) of every rotation: entire, and without its last letter.

    ``first`` is false where the skipped letter follows an equal one. Skipping either gives the same
    word, so only the first of them counts when a letter was added or lost.
    """
    size = F.char_length(word)
    turned = lambda i, upto: F.concat(F.substring(word, i + 1, size), F.lit(END), F.substring(word, F.lit(1), upto))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        turned(i, i).alias("shared"), F.lit(True).alias("whole"), F.lit(True).alias("first")))
    skipping = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        turned(i, i - 1).alias("shared"), F.lit(False).alias("whole"),
        ((i == 1) | (F.substring(word, i, F.lit(1)) != F.substring(word, i - 1, F.lit(1)))).alias("first")))
    return F.concat(whole, skipping)


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of every word in (word, n) that has near words.

    Near words differ by one letter added, lost or replaced. ``best`` is (-n, word) of the most
    frequent near word, of equals the smallest in code-point order.
    """
    ranges = (words.select("word", "n", F.inline(_rotations(F.col("word")))).groupBy("shared")
              .agg(F.collect_list(F.struct((-F.col("n")).alias("rare"), "word", "whole", "first")).alias("members"))
              .filter(F.size("members") > 1))

    def near(m: Column) -> Column:
        """The other members of the range that are one edit from ``m``."""
        return F.filter("members", lambda o: (o["word"] != m["word"]) & (
            (~o["whole"] & ~m["whole"]) | (o["whole"] & m["first"]) | (m["whole"] & o["first"])))

    found = F.transform("members", lambda m: F.struct(
        m["word"].alias("word"), F.transform(near(m), lambda o: F.struct(o["rare"].alias("rare"), o["word"].alias("word"))).alias("near")))
    return (ranges.select(F.inline(found)).filter(F.size("near") > 0)
            .groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best")))


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms. Each step doubles how far it looks."""
    spark, folder, step = forms.sparkSession, run_folder(forms.sparkSession, "spelling"), 0
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        step += 1


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in (word, n); words must differ.

    ``form`` is the most frequent near word, if it is at least ``times`` as frequent as the word,
    else NULL. ``root`` is where the forms lead, for a word without one the word itself. Without
    words the result is empty.
    """
    spark, path = words.sparkSession, run_folder(words.sparkSession, "words")
    words.select("word", "n").write.parquet(path)  # counted once, read for the ranges and for the result
    words = spark.read.parquet(path)
    form_n = -F.col("best.rare")
    led = F.coalesce(form_n >= times * F.col("n"), F.lit(False))
    variants = words.join(neighbours(words), "word", "left").select(
        "word", F.when(led, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, form_n).alias("form_n"))
    variants.write.parquet(f"{path}-variants")
    variants = spark.read.parquet(f"{path}-variants")
    roots = _follow(variants.filter("form IS NOT NULL"))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
