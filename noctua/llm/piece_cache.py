"""Encoding texts word by word with a bounded memory of words seen before.

Byte-level tokenizers never join characters across a space that precedes a
non-space, so a text can be cut there, each part encoded once, and the ids
joined.
"""

from __future__ import annotations

import re
from collections.abc import Callable

# A space that another white space follows: the cut would fall inside a run.
_LONG_GAP = re.compile(r" \s")
# A line break between words always stands alone.
_LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
# Longer stretches seldom come back, and their number would not bound the memory.
LONGEST_WORD = 100


class _Pieces(dict):
    """Ids of words as bytes. Holds at most two generations of `limit` words."""

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__()
        self.encode, self.limit, self.older = encode, limit, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            ids = self.encode(word)
        if len(word) > LONGEST_WORD:
            return ids
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class PieceCache:
    """Encodes whole texts given a function that encodes any string to id bytes.

    Texts that contain one of `special` are encoded in one go, since such
    strings may hold spaces of their own.
    """

    def __init__(self, encode: Callable[[str], bytes], special: tuple[str, ...] = (), limit: int = 250_000):
        self.encode, self.special = encode, special
        self.first = _Pieces(lambda word: self._new(word, "", self.first), limit)
        self.spaced = _Pieces(lambda word: self._new(word, " ", self.spaced), limit)

    def _new(self, word: str, before: str, known: _Pieces) -> bytes:
        """Encode a new word through parts that are more likely to be known: its
        lines, and a mark after letters, which always stands alone."""
        if "\n" in word:
            head, *lines = _LINE_BREAK.split(word)
            if lines:
                return self.first["\n"].join([known[head], *map(self.first.__getitem__, lines)])
        if word[-1:] in (",", ".") and word[:-1].isalpha():
            return known[word[:-1]] + self.first[word[-1]]
        return self.encode(before + word)

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        if _LONG_GAP.search(text) or any(s in text for s in self.special):
            return self.encode(text)
        head, *rest = text.split(" ")
        return (self.first[head] if head else b"") + b"".join(map(self.spaced.__getitem__, rest))
