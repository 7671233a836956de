"""SentencePiece encoding and decoding of whole texts.

Pieces never reach from one word into the next, nor from letters into punctuation if the model
has no such piece, so words are encoded apart, where the text lies: nothing is shuffled. A
word is a lattice whose edges are its substrings that the piece table has. A fold over the edges
gives the segmentation.

Byte-pair models define the segmentation by merges, best piece first, and not as the path of
the highest total score: the fold therefore takes the edges in that order, each as soon as two
neighbouring pieces form it. Characters without a piece become bytes.
"""

from __future__ import annotations

import re
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollbook.llm.rows import literal_array, whole_text

BLANK = "▁"
_KEPT = 1_000_000  # words remembered by a worker, at most
_LONGEST = 48  # longer words rarely repeat and are not remembered
_MARKS = r"\x00-\x1f!-/:-@\[-`{-~\x80-\xbf\u2000-\u206f"

_encoders: dict[str, "WordEncoder"] = {}


def word_pattern(pieces: dict[str, int]) -> str:
    """What counts as a word: the blanks before it, then letters or marks, or both if some piece holds both."""
    mixed = re.compile(f"[{_MARKS}][^{BLANK}{_MARKS}]|[^{BLANK}{_MARKS}][{_MARKS}]")
    if any(map(mixed.search, pieces)):
        return f"{BLANK}*[^{BLANK}]+|{BLANK}+"
    return f"{BLANK}*(?:[{_MARKS}]+|[^{BLANK}{_MARKS}]+)|{BLANK}+"


class WordEncoder:
    """Encodes texts to the bytes of little-endian 32-bit ids."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ordinary = [i for i in range(model.get_piece_size())
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in ordinary}
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in ordinary}  # a lower rank merges first
        self.first_byte = model.piece_to_id("<0x00>")
        self.words_of = re.compile(word_pattern(self.ids)).findall
        self.known: dict[str, bytes] = {}

    def segment(self, word: str) -> list[str]:
        """The pieces of a word, in time that hardly grows faster than its length."""
        rank_of, size = self.ranks.get, len(word)
        end, before = list(range(1, size + 1)), list(range(-1, size))  # of the piece that starts at each place
        edges = [(rank, a, a + 2) for a in range(size - 1) if (rank := rank_of(word[a:a + 2])) is not None]
        heapify(edges)
        while edges:
            _, a, b = heappop(edges)
            middle = end[a]
            if not a < middle < b or end[middle] != b:  # one of its two pieces has gone into another
                continue
            end[a], end[middle], before[b] = b, 0, a
            left = before[a]
            if left >= 0 and (rank := rank_of(word[left:b])) is not None:
                heappush(edges, (rank, left, b))
            if b < size and (rank := rank_of(word[a:end[b]])) is not None:
                heappush(edges, (rank, a, end[b]))
        return [word[a:b] for a, b in enumerate(end) if b]

    def _encode_word(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.segment(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.first_byte + byte for byte in piece.encode())
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The text gets a blank in front, as the models expect."""
        words = self.words_of(BLANK + text.replace(" ", BLANK)) if text else []
        if len(self.known) > _KEPT:
            self.known.clear()
        new = set(words).difference(self.known)
        for word in new:
            self.known[word] = self._encode_word(word)
        found = b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > _LONGEST:
                del self.known[word]
        return found


def word_encoder(model_path: str) -> WordEncoder:
    """This worker's encoder for a model file; what it remembers lasts over tasks."""
    if model_path not in _encoders:
        _encoders[model_path] = WordEncoder(model_path)
    return _encoders[model_path]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ids of every document, as the SentencePiece library encodes its text.

    NULL and empty texts have no ids. Rows equal in doc_id and text get the same ids. Other
    columns are ignored, and an empty table gives no rows.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = [word_encoder(model_path).encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return docs.select("doc_id", encode(whole_text()).alias("ids"))


def decode_ids(ids: Column, model_path: str) -> Column:
    """The text that an array of ids stands for; NULL stays NULL.

    Each id is looked up as the bytes of its piece, control pieces as none. Bytes that form no
    character become U+FFFD.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)

    def as_hex(i: int) -> str:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            return piece[3:5]
        return "" if model.is_control(i) else piece.replace(BLANK, " ").encode().hex()

    table = literal_array([as_hex(i) for i in range(model.get_piece_size())], "string")
    joined = F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))
    return F.regexp_replace(F.make_valid_utf8(joined.cast("string")), "^ ", "")
