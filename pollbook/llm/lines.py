"""Removes passages that repeat earlier ones, by winnowing over the hashes of their lines.

A line ends at a line break or after a sentence, so a passage is found wherever it stands. Of any
``WINDOW`` lines in a row, the one with the smallest hash is an anchor (of equal ones the last), and
so is every long line. Lines of middling length go before short ones, which many texts share. Equal
passages have equal anchors inside, wherever they stand. The fingerprints of a text are its anchors,
but short ones count only together with the lines up to the next anchor.

Fingerprints meet at the first place that holds each one: a minimum per hash, never pairs of
places. A match is extended both ways while the lines agree; beyond ``WINDOW`` lines there is
another fingerprint. Matches that continue each other form a run, and all but its first place
lose it. Only hashes and positions are shuffled until the texts are rewritten.

Every repeated passage of 50 words or more holds a fingerprint. With fewer than four lines it has a
long one; otherwise each of its lines lies in a window, so a line of middling length gives an anchor,
and without any it has over eight lines and two anchors. Runs of fewer than ``LEAST_WORDS`` words always stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollbook.llm.rows import row_id, text_hash, whole_text
from pollbook.session import run_folder

LEAST_WORDS = 20  # of a run that is deleted
WINDOW = 4
MIDDLING_WORDS = 7  # an anchor of so many words is a fingerprint by itself
LONG_WORDS = 14  # a line of so many words is always an anchor
FREQUENT = 1000  # at most so many fingerprints are in one row of so many or more


def split_lines(text: Column) -> Column:
    """Lines and sentences with their trailing white space; joined they give the text again."""
    return F.split(text, r"(?<=\n)|(?<=[.!?] )(?=\S)")


def _shown(line: Column) -> Column:
    """What of a line is compared; nothing is left of a blank one."""
    return F.btrim(line, F.lit(" \t\r\n"))


def _words(line: Column) -> Column:
    return 1 + F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))


def _anchors() -> Column:
    """The positions of the anchors, from the lines' ranks ``r`` and numbers of words ``w``."""
    def smallest(x: Column, i: Column) -> Column:
        """Whether some window has line i as its last smallest; windows may reach beyond the text."""
        after = [F.coalesce(F.get("r", i + k) > x, F.lit(True)) for k in range(1, WINDOW)]
        before = [F.coalesce(F.get("r", i - k) >= x, F.lit(True)) for k in range(1, WINDOW)]
        out = F.lit(False)
        for k in range(WINDOW):
            window = F.lit(True)
            for ok in before[:k] + after[:WINDOW - 1 - k]:
                window = window & ok
            out = out | window
        return out

    return F.filter(F.transform("r", lambda x, i: F.when((F.get("w", i) >= LONG_WORDS) | smallest(x, i), i)), lambda i: i.isNotNull())


def _fingerprints(docs: DataFrame) -> DataFrame:
    """(id, key, gram, check, at, size, before, after) of every fingerprint; positions count the lines that are not blank.

    ``gram`` and ``check`` are two hashes of its lines, 96 bits together, so that unrelated lines don't meet.
    ``before`` and ``after`` are short hashes of the neighbouring lines, the nearest first.
    """
    lines = docs.select(row_id().alias("id"), text_hash().alias("key"), split_lines(whole_text()).alias("lines"))
    shown = F.filter(F.transform("lines", _shown), lambda x: x != "")
    sized = lines.select("id", "key", shown.alias("shown")).select(
        "id", "key", F.transform("shown", lambda x: F.xxhash64(x)).alias("h"), F.transform("shown", _words).alias("w"))

    def stretch(at: Column, size: Column) -> Column:
        short = lambda i: F.shiftright(F.get("h", i), 32).cast("int")
        near = lambda first, step: F.struct(*[short(first + step * k).alias(f"l{k}") for k in range(WINDOW - 1)])
        return F.struct(F.xxhash64(F.slice("h", at + 1, size)).alias("gram"), F.hash(F.slice("h", at + 1, size)).alias("check"), at.alias("at"), size.alias("size"),
                        near(at - 1, -1).alias("before"), near(at + size, 1).alias("after"))

    short = lambda at: F.get("w", at) < MIDDLING_WORDS
    following = lambda k: F.get("anchors", k + 1)
    between = F.transform("anchors", lambda p, k: F.when((short(p) | short(following(k))) & following(k).isNotNull(), stretch(p, following(k) - p + 1)))
    alone = F.transform("anchors", lambda p: F.when(~short(p), stretch(p, F.lit(1))))
    found = F.filter(F.concat(between, alone), lambda g: g.isNotNull())
    # Ranks are hashes without their sign, negative for lines that go before short ones.
    rank = F.transform("h", lambda x, i: F.when(short(i), F.abs(F.shiftright(x, 1))).otherwise(-F.abs(F.shiftright(x, 1)) - 1))
    return sized.withColumn("r", rank).withColumn("anchors", _anchors()).select("id", "key", F.inline(found))


def _agreeing(side: str) -> Column:
    """How many neighbouring lines agree with those at the first place."""
    out = F.lit(WINDOW - 1)
    for k in reversed(range(WINDOW - 1)):
        out = F.when(F.col(f"{side}.l{k}") == F.col(f"first.{side}.l{k}"), out).otherwise(k)
    return out


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(id, key, matches): per document its stretches of lines that an earlier place has too.

    A match is (other, shift, from, to): the first place's document, how far it lies back, and the
    lines of this document. Documents are ordered by id and text hash; within a document by
    position. Rows that are equal in doc_id and text count as one document.
    """
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "lines")
    _fingerprints(docs).write.parquet(path)  # hashed once, read for the first places and for matches
    grams = spark.read.parquet(path)
    gram, place = ["gram", "check"], F.struct("id", "key", "at")
    first = (grams.groupBy(*gram).agg(F.min(F.struct("id", "key", "at", "before", "after")).alias("first"), F.max(place).alias("last"),
                                       F.count(F.lit(1)).alias("n"))
             .filter(F.struct("first.id", "first.key", "first.at") != F.col("last")))
    first.write.parquet(f"{path}-first")
    first = spark.read.parquet(f"{path}-first")
    # A fingerprint that is everywhere would fill one task of the join; there are few such, so they
    # go to all tasks instead.
    often = F.broadcast(first.filter(F.col("n") >= F.lit(grams.count() / FREQUENT)).select(*gram, "first"))
    rest = grams.join(often.select(*gram), gram, "left_anti").join(first.select(*gram, "first"), gram)
    later = grams.join(often, gram).unionByName(rest).filter(place != F.struct("first.id", "first.key", "first.at"))
    match = F.struct(F.struct("first.id", "first.key").alias("other"), (F.col("at") - F.col("first.at")).alias("shift"),
                     (F.col("at") - _agreeing("before")).alias("from"), (F.col("at") + F.col("size") - 1 + _agreeing("after")).alias("to"))
    return later.groupBy("id", "key").agg(F.sort_array(F.collect_set(match)).alias("matches"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once a row, though a function over an array reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _runs(words: Column) -> Column:
    """The lines of all runs of ``LEAST_WORDS`` or more: matches of one other place that touch, joined."""
    none = F.array().cast("array<struct<from:int,to:int>>")

    def closed(acc: Column) -> Column:
        """The runs so far, with the open one if it is long enough."""
        size = acc["to"] - acc["from"] + 1
        enough = F.aggregate(F.slice(words, acc["from"] + 1, size), F.lit(0), lambda a, b: a + b) >= LEAST_WORDS
        return F.when((acc["to"] >= 0) & enough, F.array_append(acc["runs"], F.struct(acc["from"], acc["to"]))).otherwise(acc["runs"])

    def step(acc: Column, m: Column) -> Column:
        goes_on = (m["other"] == acc["other"]) & (m["shift"] == acc["shift"]) & (m["from"] <= acc["to"] + 1)
        return F.when(F.coalesce(goes_on, F.lit(False)), F.struct(
            acc["other"].alias("other"), acc["shift"].alias("shift"), acc["from"].alias("from"),
            F.greatest(acc["to"], m["to"]).alias("to"), acc["runs"].alias("runs"))).otherwise(F.struct(
                m["other"].alias("other"), m["shift"].alias("shift"), m["from"].alias("from"), m["to"].alias("to"), closed(acc).alias("runs")))

    start = F.struct(F.lit(None).cast("struct<id:bigint,key:bigint>").alias("other"), F.lit(0).alias("shift"), F.lit(0).alias("from"),
                     F.lit(-1).alias("to"), none.alias("runs"))
    runs = F.aggregate("matches", start, step, closed)
    return F.array_distinct(F.flatten(F.transform(runs, lambda r: F.sequence(r["from"], r["to"]))))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated run of lines deleted from all but its first document.

    Runs of 50 words or more are always found, shorter ones mostly, and none with fewer than
    ``LEAST_WORDS`` words goes. Lines of a run that stood in other company before may stay, with their
    neighbours, as each fingerprint is compared only with its first place.
    All rows and columns stay, in the same order of columns; if n_chars is among them it counts what is
    left. A text that repeats earlier ones throughout becomes empty. Texts without repeats, NULL and
    empty texts are unchanged.
    """
    rows = docs.select(F.struct("*").alias("row"), row_id().alias("id"), text_hash().alias("key"))
    joined = rows.join(repeated_stretches(docs), ["id", "key"], "left")
    lines = joined.withColumn("lines", F.when(F.col("matches").isNotNull(), split_lines(F.col("row.text"))))
    # Positions among non-empty lines, back to positions in the text.
    filled = F.filter(F.transform("lines", lambda x, i: F.when(_shown(x) != "", i)), lambda i: i.isNotNull())
    lines = lines.withColumn("filled", filled)
    words = F.transform("filled", lambda i: _words(_shown(F.get("lines", i))))
    gone = F.transform(_once(words, _runs), lambda i: F.get("filled", i))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    text = F.array_join(_once(F.col("lines"), lambda x: F.transform("kept", lambda i: F.get(x, i))), "")
    rewritten = (lines.withColumn("removed", gone)
                 .withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
                 .select("row", F.when(F.col("kept").isNotNull(), text).otherwise(F.col("row.text")).alias("new")))
    out = {"text": F.col("new")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out["n_chars"] = F.when(F.col("new") == F.col("row.text"), F.col("row.n_chars")).otherwise(F.length("new")).cast(kind)
    return rewritten.select(*[out[c].alias(c) if c in out else F.col("row")[c].alias(c) for c in docs.columns])
