"""Token ids of whole texts with a tokenizer file, fast enough for large corpora.

Encoding is the costly step of every job on token ids. Pre-tokenizers cut a text wherever
letters or digits meet other characters, so each such piece is encoded once a worker and then
looked up. The pieces of a text joined are exactly its encoding as a whole.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# The pre-tokens of byte-level tokenizers, and of those that lower the case and drop white space.
_SPACED = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W_]+| ?(?:[^\w\s]|[_\x1c-\x1f])+|\s+(?!\S)|\s+")
_LOWERED = re.compile(r"'(?:[sS]|[tT]|[rR][eE]|[vV][eE]|[mM]|[lL][lL]|[dD])|[^\W_]+|(?:[^\w\s]|[_\x1c-\x1f])+")
# Words that every byte-level pre-tokenizer leaves whole.
_LATIN = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+")
_KEPT = 1_500_000  # pieces remembered by a worker, at most
_LONGEST = 48  # longer pieces rarely repeat and are not remembered

_encoders: dict[str, "Encoder"] = {}


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level models know each byte: itself if printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Known(dict):
    """The ids of pieces, each encoded when it is first looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= _LONGEST:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts to the bytes of little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # Marks such as <|endoftext|>, which have an id of their own wherever they stand in a text.
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = _SPACED if self._whole(" ") else _LOWERED
        before = self.tokenizer.pre_tokenizer
        plain = self.tokenizer.normalizer is None and isinstance(before, ByteLevel) and not before.add_prefix_space
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.known = _Known(self._piece if plain else self._whole)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        """A single word goes straight to the model, which saves taking it apart again."""
        if not _LATIN.fullmatch(piece):
            return self._whole(piece)
        spelled = piece.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.model.tokenize(spelled)], dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        # Normalising may join characters across pieces, and so may the dot that İ leaves in lower case.
        if "İ" in text or not unicodedata.is_normalized("NFC", text) or any(m in text for m in self.marks):
            return self._whole(text)
        if len(self.known) > _KEPT:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, self.pieces.findall(text)))


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file; what it remembers lasts over tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def encode_all(path: str, texts: Iterable[str | None], end_id: int) -> Iterable[np.ndarray]:
    """The ids of each text (NULL: empty), followed by ``end_id``."""
    tail = np.array([end_id], dtype="<u4").tobytes()
    encode = encoder(path).encode
    for text in texts:
        yield np.frombuffer(encode(text or "") + tail, dtype="<u4")
