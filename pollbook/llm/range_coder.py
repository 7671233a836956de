"""Compresses token ids with an adaptive context-mixing range coder.

A block is coded on its own: its model starts empty, and a checksum guards it. The block's ids
are dealt to parallel lanes that take one step at a time and share the model, so all
arithmetic runs on whole arrays.

Each id is predicted from the last two ids (order 2) and from the last one (order 1). How often
such predictions came true, in each state of confidence of both, gives the probability that the
candidate is right. Otherwise the id is coded by how often it occurred so far (order 0).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
LEAST_STEPS = 64
_TOP, _BOTTOM, _WORD = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64(16)
_ONE, _ALL = np.uint64(1), np.uint64(2**64 - 1)
_FLAG = 1 << 16
_TABLE = 1 << 18
_SURE = 15


class _Model:
    def __init__(self, vocabulary: int):
        self.counts = np.ones(vocabulary, dtype=np.int64)
        self.seen = self.waiting = 0
        self.uncounted: list[np.ndarray] = []
        # What followed last, times 16, plus how often in a row (at most _SURE).
        self.after1, self.after2 = np.zeros(vocabulary, dtype=np.int64), np.zeros(_TABLE, dtype=np.int64)
        self.right, self.asked = np.full(512, 0.4), np.full(512, 0.8)
        self._weigh()
        self._cumulate()

    def _weigh(self) -> None:
        self.chance = np.minimum(np.maximum(self.right / self.asked * _FLAG, 32), _FLAG - 32).astype(np.uint64)

    def _cumulate(self) -> None:
        if self.uncounted:
            self.counts += np.bincount(np.concatenate(self.uncounted), minlength=len(self.counts)) * 24
            self.uncounted.clear()
        self.frequency = self.counts.astype(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(self.counts)]).astype(np.uint64)
        self.waiting = 0

    def predict(self, last: np.ndarray, previous: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The candidate of each lane, and the frequency out of _FLAG that it is right."""
        self.last, self.pair = last, (previous * 40503 + last * 31337) & (_TABLE - 1)
        one, two = self.after1[last], self.after2[self.pair]
        self.a, self.b, self.s1, self.s2 = one >> 4, two >> 4, one & _SURE, two & _SURE
        self.state = (self.s2 * 16 + self.s1) * 2 + (self.a == self.b)
        return np.where(self.s2 > 0, self.b, self.a), self.chance[self.state]

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        asked = np.bincount(self.state * 2 + hit, minlength=1024).reshape(512, 2)
        self.right += asked[:, 1]
        self.asked += asked.sum(axis=1)
        self._weigh()
        once = ids * 16 + 1
        self.after1[self.last] = once + np.minimum(self.s1, _SURE - 1) * (self.a == ids)
        self.after2[self.pair] = once + np.minimum(self.s2, _SURE - 1) * (self.b == ids)
        self.uncounted.append(ids)
        self.seen += len(ids)
        self.waiting += len(ids)
        if self.waiting * 8 >= self.seen:
            self._cumulate()


def _lanes(n: int) -> tuple[int, int]:
    lanes = max(1, min(LANES, n // LEAST_STEPS))
    return lanes, -(-n // lanes)


def _narrow(low, span, at, start, size, total) -> None:
    part = span[at] // total
    low[at] += part * start
    span[at] = part * size


def _choose(low, span, at, sure, hit) -> None:
    """Narrows each lane to the part for a right candidate, ``sure`` out of _FLAG, or to the rest."""
    part = span[at] >> _WORD
    right = part * sure
    low[at] += right * ~hit
    span[at] = np.where(hit, right, (part << _WORD) - right)


def _full(low, span, at) -> np.ndarray:
    """Which lanes of ``at`` have a finished word at the top, after closing intervals that straddle."""
    bottom, width = low[at], span[at]
    found = np.flatnonzero(((bottom ^ (bottom + width)) < _TOP) | (width < _BOTTOM))
    # A slice of lanes starts at the first.
    full = found if isinstance(at, slice) else at[found]
    if len(full):
        bottom = bottom[found]
        tight = full[(bottom ^ (bottom + width[found])) >= _TOP]
        if len(tight):
            span[tight] = (~low[tight] + _ONE) & (_BOTTOM - _ONE)
    return full


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """A block: counts, checksum and the words of every lane."""
    n = len(ids)
    head = struct.pack("<III", n, vocabulary, zlib.crc32(ids.astype("<u4").tobytes()))
    if not n:
        return head
    lanes, steps = _lanes(n)
    grid = np.zeros(lanes * steps, dtype=np.int64)
    grid[:n] = ids
    grid = grid.reshape(lanes, steps).T.copy()  # one row for each step
    model = _Model(vocabulary)
    low, span = np.zeros(lanes, dtype=np.uint64), np.full(lanes, _ALL)
    words, used = np.zeros((lanes, 4 * steps + 8), dtype="<u2"), np.zeros(lanes, dtype=np.int64)

    def settle(at: np.ndarray) -> None:
        while len(at := _full(low, span, at)):
            words[at, used[at]] = low[at] >> np.uint64(48)
            used[at] += 1
            low[at] <<= _WORD
            span[at] <<= _WORD

    last, previous = np.zeros(lanes, dtype=np.int64), np.zeros(lanes, dtype=np.int64)
    every = np.arange(lanes)
    for t in range(steps):
        at = slice(max(0, -(-(n - t) // steps)))
        now = grid[t, at]
        guess, sure = model.predict(last[at], previous[at])
        hit = guess == now
        _choose(low, span, at, sure, hit)
        settle(at)
        missed = np.flatnonzero(~hit)
        rest = now[missed]
        if len(missed):
            _narrow(low, span, missed, model.before[rest], model.frequency[rest], model.before[-1])
            settle(missed)
        model.learn(now, hit)
        previous[at], last[at] = last[at], now
    for _ in range(4):
        words[every, used] = low >> np.uint64(48)
        used += 1
        low <<= _WORD
    return head + used.astype("<u4").tobytes() + words[np.arange(words.shape[1]) < used[:, None]].tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if they don't match its checksum."""
    n, vocabulary, checksum = struct.unpack_from("<III", block)
    lanes, steps = _lanes(n)
    grid = np.zeros((steps, lanes), dtype=np.int64)
    if n:
        used = np.frombuffer(block, "<u4", lanes, 12).astype(np.int64)
        words = np.append(np.frombuffer(block, "<u2", offset=12 + 4 * lanes), np.zeros(8, "<u2")).astype(np.uint64)
        place = np.cumsum(used) - used
        model = _Model(vocabulary)
        low, span, code = np.zeros(lanes, dtype=np.uint64), np.full(lanes, _ALL), np.zeros(lanes, dtype=np.uint64)

        def pull(at: np.ndarray) -> None:
            code[at] = (code[at] << _WORD) | words[np.minimum(place[at], len(words) - 1)]
            place[at] += 1

        def settle(at: np.ndarray) -> None:
            while len(at := _full(low, span, at)):
                pull(at)
                low[at] <<= _WORD
                span[at] <<= _WORD

        every = np.arange(lanes)
        for _ in range(4):
            pull(every)
        last, previous = np.zeros(lanes, dtype=np.int64), np.zeros(lanes, dtype=np.int64)
        for t in range(steps):
            at = slice(max(0, -(-(n - t) // steps)))
            now, sure = model.predict(last[at], previous[at])
            hit = code[at] - low[at] < (span[at] >> _WORD) * sure
            _choose(low, span, at, sure, hit)
            settle(at)
            missed = np.flatnonzero(~hit)
            if len(missed):
                total = model.before[-1]
                value = np.minimum((code[missed] - low[missed]) // (span[missed] // total), total - _ONE)
                order, rest = np.argsort(value), np.empty(len(value), dtype=np.int64)
                rest[order] = np.searchsorted(model.before, value[order], side="right") - 1  # faster in ascending order
                now[missed] = rest
                _narrow(low, span, missed, model.before[rest], model.frequency[rest], total)
                settle(missed)
            model.learn(now, hit)
            previous[at], last[at] = last[at], now
            grid[t, at] = now
    out = grid.T.ravel()[:n].astype("<u4")
    if zlib.crc32(out.tobytes()) != checksum:
        raise ValueError("a block of token ids does not match its checksum")
    return out
