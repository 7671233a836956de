"""Finds stretches of words that repeat with a fixed period, such as looping boilerplate.

A run is a maximal stretch whose words recur after ``period`` words, the smallest such number,
with at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods. Every word of a run therefore
occurs ``MIN_PERIODS`` times in it. Words too rare for that within their segment (at first the
whole text) belong to no run, so they split the segment; this goes on until nothing changes, and
hardly any ordinary prose is left. Only the surviving segments are scanned for lags.

The scan takes the lags in octaves. For lags from ``width`` / 2 up to ``width``, the distance
from a stretch of ``width`` words to its next copy is the one lag that can hold there, so each
octave is one sort, however many lags it has, and a text of a million words is no obstacle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollbook.llm.rows import whole_text

MIN_WORDS = 24
MIN_PERIODS = 3  # the lag scan relies on three or more

# Texts are taken together up to this size, so that short ones share the cost of a step.
_BYTES_TOGETHER = 4_000_000

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _bounds(at: np.ndarray) -> np.ndarray:
    """Where the stretches of consecutive numbers begin, and the end."""
    return np.concatenate([[0], np.flatnonzero(np.diff(at) != 1) + 1, [len(at)]])


def surviving_segments(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The positions in ``at`` that can belong to a run; consecutive ones form a segment."""
    several = words.max(initial=0) + 1
    while len(at):
        sizes = np.diff(_bounds(at))
        segment = np.repeat(np.arange(len(sizes)), sizes)
        _, which, often = np.unique(segment * several + words[at], return_inverse=True, return_counts=True)
        kept = at[(often[which] >= MIN_PERIODS) & (sizes[segment] >= MIN_WORDS)]
        if len(kept) == len(at):
            break
        at = kept
    return at


def scan_lags(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run within the segments ``at``, ordered by start and period."""
    found = [np.empty((0, 3), np.int64)]
    if len(at):
        # Each segment is followed by a number of its own, which no other stretch of words holds.
        edges = _bounds(at)
        ends = edges[1:]
        grams = np.insert(words[at], ends, words.max() + 1 + np.arange(len(ends)))
        where = np.insert(at, ends, at[ends - 1] + 1)
        sizes = np.diff(edges) + 1
        width = 1
        while len(grams):
            # Equal grams, in order of place: the next copy is the next one in the sort.
            order = np.argsort(grams, kind="stable")
            equal = grams[order[1:]] == grams[order[:-1]]
            lag = np.zeros(len(grams), np.int64)
            lag[order[:-1][equal]] = np.diff(order)[equal]
            lag[(lag * 2 <= width) | (lag > width)] = 0
            first = np.flatnonzero((lag > 0) & (lag != np.concatenate([[0], lag[:-1]])))
            change = np.flatnonzero(np.diff(np.concatenate([lag, [0]]))) + 1
            last = change[np.searchsorted(change, first, side="right")] - 1 if len(first) else first
            period = lag[first]
            found.append(np.stack([where[first], last - first + period + width, period], axis=1))
            # Numbers for grams of twice the width, in segments long enough for the next lags.
            number = np.empty(len(grams), np.int64)
            number[order] = np.concatenate([[0], np.cumsum(~equal)])
            following = np.concatenate([number[width:], len(grams) + np.arange(min(width, len(grams)))])
            grams = number * (2 * len(grams) + 1) + following
            enough = sizes > MIN_PERIODS * (width + 1)
            here = np.repeat(enough, sizes)
            grams, where, sizes, width = grams[here], where[here], sizes[enough], width * 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of(texts: list[bytes]) -> Iterator[tuple[list[dict], str]]:
    """Runs and collapsed text of each of the texts."""
    split = [t.split() for t in texts]  # at blanks, tabs, line breaks and form feeds of ASCII
    starts = np.cumsum([0] + [len(s) + 1 for s in split])
    numbers, fresh = {}, count()
    words = np.full(starts[-1], -1, np.int64)
    for start, s in zip(starts, split):
        words[start:start + len(s)] = np.fromiter(map(numbers.setdefault, s, fresh), np.int64, len(s))
    runs = scan_lags(words, surviving_segments(words, np.flatnonzero(words >= 0)))
    # A word goes if a run holds it after the run's first period.
    begin, end = runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1]
    depth = np.bincount(begin, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
    kept = np.cumsum(depth) == 0
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, s in enumerate(split):
        own = runs[cuts[i]:cuts[i + 1]]
        if len(own):
            s = [w for w, k in zip(s, kept[starts[i]:]) if k]
        yield ([{"start": a - starts[i], "length": n, "period": p} for a, n, p in own.tolist()], b" ".join(s).decode())


def _together(texts: list[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for t in texts:
        held.append(t)
        size += len(t)
        if size >= _BYTES_TOGETHER:
            yield held
            held, size = [], 0
    yield held


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``docs``; other columns are ignored.

    ``runs`` lists (start, length, period) in words, by start and then period. ``collapsed`` is
    the text with one period left of each run, its words joined by single blanks. NULL and empty
    texts have no runs and collapse to an empty text. Rows are treated each for itself, repeated
    ones too.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch.column(1).to_pylist()]
            found = [row for group in _together(texts) for row in _runs_of(group)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r for r, _ in found], _RUNS), pa.array([c for _, c in found], pa.string())],
                names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        each, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def strongest(runs: str) -> Column:
    """The run with the most periods; of equals the first, then the one with the smallest period. NULL without runs."""
    ranked = F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("few"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(ranked)
