"""Byte-pair encoding by longest matches, and decoding by an offset table.

The merges of a byte-pair vocabulary give each string exactly one sequence of
tokens in which no two neighbours would have merged differently. The encoder
looks for that sequence directly: an Aho-Corasick automaton lists the tokens
found in a word, the longest one that is compatible with its left neighbour is
taken, and where none is, the encoder steps back and never visits that
position again. The work is linear in the length of the text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.piece_cache import PieceCache

# How byte-level vocabularies cut a text into words before any merge.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file:
    printable Latin-1 characters for themselves, the rest from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class PairEncoder:
    """Encoder and decoder of a byte-level vocabulary file with merges."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        number = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max(*number.values(), *self.special.values())
        tokens = [b""] * size
        for name, i in number.items():
            tokens[i] = bytes(letters[c] for c in name)
        for name, i in self.special.items():
            tokens[i] = name.encode()

        # For each pair that merges: its rank. For each merged token: its parts.
        self.rank, parts = {}, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = number[left], number[right]
            self.rank[pair] = rank
            parts.setdefault(number[left + right], (*pair, rank))
        self.parts = parts
        self.compatible = lru_cache(maxsize=500_000)(self._compatible)

        self.length = [len(t) for t in tokens]
        by_bytes = {tokens[i]: i for i in number.values()}
        self.shorter = [next((by_bytes[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in by_bytes), None)
                        for t in tokens]
        self.automaton = ahocorasick.Automaton()
        for token, i in by_bytes.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()

        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum(self.length)])
        self.kind = "<u2" if size <= 1 << 16 else "<u4"
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.encode_bytes = PieceCache(self._encode, tuple(self.special))

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The tokens that stood at one side of a token while it was built, each
        with the rank of the merge that used it up."""
        gone = float("inf")
        while True:
            yield token, gone
            if token not in self.parts:
                return
            gone = self.parts[token][2]
            token = self.parts[token][side]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two neighbours stay apart: no merge across their border comes
        before the merges that use up its parts. Of equal merges the left one
        comes first."""
        return not any((rank := self.rank.get((a, b))) is not None and rank < a_gone and rank <= b_gone
                       for a, a_gone in self._edge(left, 1) for b, b_gone in self._edge(right, 0))

    def encode_word(self, word: bytes) -> list[int]:
        longest = {}
        for last, token in self.automaton.iter(word.decode("latin-1")):
            longest[last + 1 - self.length[token]] = token
        out, at, closed = [], 0, set()
        token = longest[0]
        while at < len(word):
            while token is not None and (at + self.length[token] in closed
                                         or out and not self.compatible(out[-1], token)):
                token = self.shorter[token]
            if token is None:
                closed.add(at)
                token = out.pop()
                at -= self.length[token]
                token = self.shorter[token]
            else:
                out.append(token)
                at += self.length[token]
                token = longest.get(at)
        return out

    def _encode(self, text: str) -> bytes:
        ids = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in WORDS.findall(part):
                    ids += self.encode_word(word.encode())
        return np.array(ids, self.kind).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for null and empty texts. Special tokens that
        are written out in the text get their own ids."""
        return np.frombuffer(self.encode_bytes(text or ""), self.kind)

    def decode(self, ids: np.ndarray) -> str:
        """The text of any ids; bytes that are not UTF-8 become U+FFFD."""
        starts, sizes = self.offsets[ids], self.offsets[ids.astype(np.int64) + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        if not len(ends):
            return ""
        place = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return self.bytes[place].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def pair_encoder(tokenizer_file: str) -> PairEncoder:
    return PairEncoder(tokenizer_file)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(text: str, tokenizer_file: str) -> Column:
    """The ids of a text column as an array; empty for null and empty texts."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = pair_encoder(tokenizer_file)
        for batch in batches:
            yield pa.array([encoder.encode(t.as_py()).astype(np.int32) for t in batch], pa.list_(pa.int32()))

    return encode(F.col(text).cast("string"))


def decoded_text(ids: str, tokenizer_file: str) -> Column:
    """The text of a column of id arrays; empty for null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = pair_encoder(tokenizer_file)
        for batch in batches:
            yield pa.array([encoder.decode(np.array(x.as_py() or [], np.int64)) for x in batch], pa.string())

    return decode(F.col(ids))


def round_trip(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Encode and decode every text: adds n_tokens, ids_sha256 over the decimal ids
    joined by commas, and decoded_sha256 over the decoded text. Only digests leave
    the task, not the ids."""

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = pair_encoder(tokenizer_file)
        decimal = [str(i) for i in range(len(encoder.length))]
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for t in batch:
                ids = encoder.encode(t.as_py())
                counts.append(len(ids))
                ids_sha.append(sha(",".join(map(decimal.__getitem__, ids.tolist()))))
                text_sha.append(sha(encoder.decode(ids)))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(text_sha)],
                                             ["n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.withColumn("_digests", digests(F.col(text).cast("string")))
            .select(*[c for c in docs.columns if c not in ("n_tokens", "ids_sha256", "decoded_sha256")], "_digests.*"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, tokenizer_file or default_vocabulary()).drop("text")
