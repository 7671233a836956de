"""Finds secrets in texts: fixed rules, and character Markov models for strings without a rule.

The rules find assigned passwords and keys, cloud access keys and long hexadecimal digests.
Beyond them, every long run of key-like characters is scored by two Markov models, one of
random strings and one of ordinary words and identifiers: the log-likelihood ratio of its
character pairs tells which of the two it resembles.

The models are trained on labelled samples taken from the corpus: ordinary are the runs of
plain documents that no rule matches; random are the values that rules match, and base64 and
hexadecimal digests of the same documents, which look as generated keys do.

All of it is column expressions. Scanning needs no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollbook.llm.rows import literal_array, whole_text

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
RUN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 8
TRAINING_DOCUMENTS = 2000
DIGESTS = 20  # random strings drawn for each training document, so that small corpora train well too
LEAST_RATIO = 0.4  # nats a character pair, for a run to count as random

_SPAN = "array<struct<start:int,kind:int,end:int,value:int>>"
_ASCII = 128


def _spans(text: Column, pattern: str, kind: int, value: int = 0, keep=None) -> Column:
    """Spans of all matches, in code points: the lengths of matches and of the gaps between add up.

    ``value`` is the group that holds the secret itself; ``keep(match, value)`` drops matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value)) if value else found
    rows = F.arrays_zip(found.alias("m"), values.alias("v"), F.split(text, pattern, -1).alias("gap"))

    def step(acc: Column, row: Column) -> Column:
        start = acc["at"] + F.length(row["gap"])
        end = start + F.length(row["m"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        (end - F.length(row["v"])).alias("value"))
        kept = row["m"].isNotNull() & (F.lit(True) if keep is None else keep(row["m"], row["v"]))
        return F.struct(F.coalesce(end, acc["at"]).alias("at"),
                        F.when(kept, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    none = F.array().cast(_SPAN)
    total = F.aggregate(rows, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), total).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans that the fixed rules find, by start and kind."""
    long_enough = lambda _, v: F.length(v) >= LEAST_VALUE
    return F.array_sort(F.concat(_spans(text, ASSIGN, 0, 2, long_enough), _spans(text, ACCESS, 1), _spans(text, HEX, 2)))


def _pairs(run: Column) -> Column:
    """The number (first * 128 + second) of each pair of neighbouring characters."""
    codes = F.transform(F.split(run, ""), F.ascii)
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: a * _ASCII + b)


def train(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> list[float]:
    """Log-likelihood ratios of all character pairs, random over ordinary.

    Fits on at most ``documents`` texts, those with the smallest hashes. Pairs are counted by
    Spark; only the counts, at most 128 x 128 for each model, reach the driver.
    """
    texts = docs.select(whole_text().alias("text")).filter("text <> ''")
    sample = texts.select(F.xxhash64("text").alias("order")).distinct().orderBy("order").limit(documents)
    chosen = texts.withColumn("order", F.xxhash64("text")).join(F.broadcast(sample), "order", "left_semi")
    text = F.col("text")
    words = F.regexp_extract_all(F.regexp_replace(F.regexp_replace(text, ASSIGN, " "), HEX + "|" + ACCESS, " "),
                                 F.lit(r"[A-Za-z0-9_-]{6,}"), F.lit(0))
    # A long mix of digits and both cases may be the very kind of string that is sought.
    words = F.filter(words, lambda w: ~((F.length(w) >= 20) & w.rlike("[0-9]") & w.rlike("[A-Z]") & w.rlike("[a-z]")))
    digest = lambda i: F.sha2(F.concat(i.cast("string"), text), 512)
    drawn = F.concat(F.transform(F.sequence(F.lit(1), F.lit(DIGESTS)), lambda i: F.base64(F.unhex(digest(i)))), F.array(digest(F.lit(0))))
    matched = F.regexp_extract_all(text, F.lit(HEX + "|" + ACCESS), F.lit(0))
    runs = chosen.select(F.explode(F.array(F.struct(F.lit(0).alias("random"), words.alias("runs")),
                                           F.struct(F.lit(1).alias("random"), F.concat(drawn, matched).alias("runs")))).alias("x"))
    counts = (runs.select("x.random", F.explode("x.runs").alias("run"))
              .select("random", F.explode(_pairs(F.col("run"))).alias("pair"))
              .filter(F.col("pair").between(0, _ASCII * _ASCII - 1)).groupBy("random", "pair").count().collect())
    models = [[0.5] * (_ASCII * _ASCII) for _ in range(2)]
    for random, pair, n in counts:
        models[random][pair] += n
    totals = [[math.log(sum(m[a * _ASCII:(a + 1) * _ASCII])) for a in range(_ASCII)] for m in models]
    return [round(math.log(models[1][p]) - totals[1][p // _ASCII] - math.log(models[0][p]) + totals[0][p // _ASCII], 3)
            for p in range(_ASCII * _ASCII)]


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """All spans as (start, kind, end, value), by start and kind; ``value`` is where the secret begins.

    Runs that the models call random count unless a rule's span touches them.
    """
    table = literal_array(ratios)

    def is_random(run: Column, _) -> Column:
        score = F.aggregate(_pairs(run), F.lit(0.0), lambda acc, p: acc + F.coalesce(F.get(table, p), F.lit(0.0)))
        return score >= LEAST_RATIO * (F.length(run) - 1)

    base = base_spans(text)
    added = F.filter(_spans(text, RUN, 3, 0, is_random),
                     lambda r: ~F.exists(base, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return F.array_sort(F.concat(base, added))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """doc_id and the spans of every row of ``docs``; NULL and empty texts have none.

    Positions count code points. Repeated rows are scanned each, other columns are ignored and
    an empty table gives no rows.
    """
    ratios = ratios or train(docs)
    return docs.select("doc_id", secret_spans(whole_text(), ratios).alias("spans"))


def mask_secrets(docs: DataFrame, ratios: list[float] | None = None, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with the value of every secret replaced by ``mask``; everything else stays.

    Overlapping values are replaced once. n_chars, if present, counts the new text.
    """
    ratios = ratios or train(docs)
    text, spans = F.col("row.text"), F.col("spans")

    def step(acc: Column, s: Column) -> Column:
        ahead = s["value"] >= acc["at"]
        gap = F.substring(text, acc["at"] + 1, s["value"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(ahead, F.concat(acc["out"], gap, F.lit(mask))).otherwise(acc["out"]).alias("out"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    rows = docs.select(F.struct("*").alias("row"), secret_spans(whole_text(), ratios).alias("spans"))
    rows = rows.select("row", F.when(F.size(spans) > 0, masked).otherwise(text).alias("new"))
    out = {"text": F.col("new")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out["n_chars"] = F.when(F.col("new") == text, F.col("row.n_chars")).otherwise(F.length("new")).cast(kind)
    return rows.select(*[out[c].alias(c) if c in out else F.col("row")[c].alias(c) for c in docs.columns])
