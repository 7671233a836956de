"""Packs documents into training sequences of a fixed length with next to no padding.

A document is cut into whole windows first; only its remainder needs company. Remainders are
packed block by block inside each task, so no token is shuffled and memory stays bounded:

1. Their lengths form a histogram of ``GRAIN``-wide bins.
2. All combinations of two or three bins that fill a window are enumerated, and non-negative
   least squares finds how often to repeat each so that the histogram is used up.
3. The repeat counts are rounded and the combinations filled with actual remainders.
4. What rounding leaves over is packed greedily, largest first, cutting a piece where a
   window is full. The last unfinished window waits for the next block; at the end of the
   task it is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pollbook.llm.rows import whole_text
from pollbook.llm.tokens import encode_all

GRAIN = 8
BLOCK_TOKENS = 4_000_000
_PARTITION_BITS = 33

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


@cache
def combinations(bins: int) -> np.ndarray:
    """All sets of two or three bins whose upper bounds add up to a window; -1 marks no third."""
    pairs = [(a, bins - a, -1) for a in range(1, bins // 2 + 1)]
    triples = [(a, b, bins - a - b) for a in range(1, bins // 3 + 1) for b in range(a, (bins - a) // 2 + 1)]
    return np.array(pairs + triples, dtype=np.int64).reshape(-1, 3)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients.

    Minimises the distance between the histogram and the lengths that the combinations use.
    The last bin of the padded histogram stands for "no third piece" and carries no error.
    """
    size = len(histogram)

    def use(x: np.ndarray) -> np.ndarray:
        used = np.bincount(combos.ravel() % (size + 1), np.repeat(x, 3), size + 1)
        used[size] = 0
        return used

    target = np.append(histogram, 0.0)
    x = np.ones(len(combos))
    for _ in range(8):  # the largest eigenvalue bounds the step
        grown = use(x)[combos].sum(axis=1)
        x = grown / np.linalg.norm(grown)
    step = 0.9 / np.linalg.norm(use(x)[combos].sum(axis=1))
    x = ahead = np.zeros(len(combos))
    momentum = 1.0
    for _ in range(steps):
        nxt = np.maximum(0, ahead - step * (use(ahead) - target)[combos].sum(axis=1))
        grown = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = nxt + (momentum - 1) / grown * (nxt - x)
        x, momentum = nxt, grown
    return x


def pack_remainders(pieces: list[Piece], window: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences made of the pieces (each shorter than a window) and the unfinished rest."""
    bins = window // GRAIN
    combos = combinations(bins)
    shelves: list[deque[Piece]] = [deque() for _ in range(bins + 1)]
    for p in pieces:
        shelves[-(-len(p.ids) // GRAIN)].append(p)
    counts = repeat_counts(np.array([len(s) for s in shelves], dtype=float), combos) if len(combos) else np.zeros(0)
    out: list[list[Piece]] = []
    for i in np.argsort(-counts, kind="stable"):
        if counts[i] < 0.01:
            break
        parts = [int(b) for b in combos[i] if b > 0]
        free = min(len(shelves[b]) // parts.count(b) for b in parts)
        for _ in range(min(free, max(1, round(counts[i])))):
            out.append([shelves[b].pop() for b in parts])

    rest, room = [], window
    for p in (p for shelf in reversed(shelves) for p in shelf):
        if len(p.ids) >= room:
            head, p = p.cut(room)
            out.append([*rest, head])
            rest, room = [], window
        if len(p.ids):
            rest.append(p)
            room -= len(p.ids)
    return out, rest


def power_of_two_sequences(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cuts an unfinished window into sequences whose lengths are powers of two."""
    total, queue = sum(len(p.ids) for p in pieces), deque(pieces)
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        row = []
        while room:
            p = queue.popleft()
            if len(p.ids) > room:
                p, left = p.cut(room)
                queue.appendleft(left)
            row.append(p)
            room -= len(p.ids)
        yield row


def pack(documents: Iterable[tuple[int | None, np.ndarray]], window: int) -> Iterator[list[list[Piece]]]:
    """Blocks of sequences for a stream of documents, each given as id and token ids."""
    ready: list[list[Piece]] = []
    pending: list[Piece] = []
    held = 0
    for doc_id, ids in documents:
        whole = Piece(doc_id, 0, ids, len(ids))
        while len(whole.ids) >= window:
            head, whole = whole.cut(window)
            ready.append([head])
        if len(whole.ids):
            pending.append(whole)
        held += len(ids)
        if held >= BLOCK_TOKENS:
            made, pending = pack_remainders(pending, window)
            yield ready + made
            ready, held = [], 0
    made, pending = pack_remainders(pending, window)
    yield [*ready, *made, *power_of_two_sequences(pending)]


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a packed sequence, with its ids as little-endian unsigned 32-bit binary.

    Every id of every document, and the ``end_id`` after it, lies in exactly one piece:
    ``start`` counts the document's ids before the piece, ``offset`` the sequence's. Sequences
    are full or have a power of two as length. A NULL or empty text gives its end id alone;
    repeated rows are packed each; a NULL doc_id stays NULL; an empty table gives no rows.
    Columns other than doc_id and text are ignored. ``window`` must be a multiple of 8.
    """
    if window % GRAIN:
        raise ValueError(f"window must be a multiple of {GRAIN}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stream():
            for batch in batches:
                ids = batch.column(0).to_pylist()
                texts = (x.as_py() for x in batch.column(1))
                yield from zip(ids, encode_all(tokenizer_path, texts, end_id))

        sequence = TaskContext.get().partitionId() << _PARTITION_BITS
        for block in pack(stream(), window):
            rows: list[tuple] = []
            for pieces in block:
                offset = 0
                for p in pieces:
                    rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence, offset))
                    offset += len(p.ids)
                sequence += 1
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, SCHEMA)
