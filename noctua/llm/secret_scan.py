"""Finding credentials in texts through a trigram index.

Each rule is a regular expression. Its mandatory trigrams are derived from
the expression as alternatives of trigram sets. A batch of texts gets posting
lists for the trigrams that any rule asks for; a rule's lists are intersected
and only the texts that remain are searched. A rule without mandatory
trigrams searches every text. The index decides where to look, never what is
found: results equal a full search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as sre
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS = "array<struct<kind string, start int, end int>>"
BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Rule:
    """A match counts when `group` of `pattern` is at least `least` bytes long."""

    kind: str
    pattern: bytes
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", rb"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", rb"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", rb"[0-9a-f]{32,}"),
)
SERVICE_RULES = (
    # Up to the END line, whatever form the line breaks have. Without one: header lines and all base64 that follows.
    Rule("private_key", rb"-----BEGIN ([A-Z ]*)PRIVATE KEY-----(?:(?:[^-]|-(?!----))*+-----END \1PRIVATE KEY-----|"
                        rb"(?:(?:\s|\\+[nr])*+[A-Za-z]+-[A-Za-z-]+:[^\n\\]*+)*+[A-Za-z0-9+/=\s\\]*)"),
    Rule("github", rb"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", rb"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("google", rb"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", rb"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: bytes) -> frozenset[frozenset[bytes]]:
    """Alternatives of lower-case trigram sets, one of which every match of the
    pattern contains. An empty set among them means that nothing is mandatory."""
    everything = frozenset([frozenset()])

    def both(a, b):
        joined = frozenset(x | y for x in a for y in b)
        return joined if len(joined) <= 64 else a

    def spelled(strings):
        return frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)

    def needs(parts):
        found, runs = everything, {b""}
        for op, arg in parts:
            if op is sre.LITERAL:
                letters = {arg}
            elif op is sre.IN and len(arg) <= 4 and all(o is sre.LITERAL for o, _ in arg):
                letters = {c for _, c in arg}
            else:
                found, runs, letters = both(found, spelled(runs)), {b""}, None
                if op is sre.SUBPATTERN:
                    found = both(found, needs(arg[3]))
                elif op is sre.BRANCH:
                    found = both(found, frozenset().union(*map(needs, arg[1])))
                elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[0] > 0:
                    found = both(found, needs(arg[2]))
            if letters:
                runs = {s + bytes([c]).lower() for s in runs for c in letters}
                if len(runs) > 16:
                    found, runs = both(found, spelled(runs)), {b""}
        return both(found, spelled(runs))

    return needs(_parser.parse(pattern))


class Scanner:
    """Rules with their compiled patterns, trigram queries and trigram table."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern), trigram_query(r.pattern)) for r in rules]
        self.trigrams = sorted({t for _, _, query in self.rules if frozenset() not in query for s in query for t in s})
        self.number = np.zeros(1 << 24, np.uint8 if len(self.trigrams) < 255 else np.uint16)
        for i, t in enumerate(self.trigrams):
            self.number[int.from_bytes(t, "big")] = i + 1

    def postings(self, texts: list[bytes]) -> dict[bytes, set[int]]:
        """For each trigram that some rule needs, the texts that contain it."""
        lower = np.frombuffer(b"\0\0".join(texts).lower() + b"\0\0", np.uint8)
        ends = np.cumsum([len(t) + 2 for t in texts])
        lists: dict[bytes, set[int]] = {t: set() for t in self.trigrams}
        for at in range(0, len(lower) - 2, 1 << 20):
            part = lower[at:at + (1 << 20) + 2].astype(np.int32)
            found = self.number[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
            where = np.flatnonzero(found)
            owner = np.searchsorted(ends, where + at, side="right")
            for pair in np.unique(found[where].astype(np.int64) << 32 | owner):
                lists[self.trigrams[(int(pair) >> 32) - 1]].add(int(pair) & 0xFFFFFFFF)
        return lists

    def spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """The spans of each text as (kind, start, end) in code points, by start
        and then in the order of the rules."""
        lists = self.postings(texts)
        found: list[list] = [[] for _ in texts]
        for order, (rule, pattern, query) in enumerate(self.rules):
            if frozenset() in query:
                candidates = range(len(texts))
            else:
                candidates = set().union(*(set.intersection(*(lists[t] for t in s)) for s in query))
            for i in candidates:
                for m in pattern.finditer(texts[i]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[i].append((m.start(), order, m.end(), rule.kind))
        out = []
        for text, spans in zip(texts, found, strict=True):
            points, at, seen = {0: 0}, 0, 0
            for place in sorted({p for start, _, end, _ in spans for p in (start, end)}):
                seen += len(text[at:place].decode("utf-8", "replace"))
                at, points[place] = place, seen
            out.append([(kind, points[start], points[end]) for start, _, end, kind in sorted(spans)])
        return out


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def secret_spans(text: str, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> Column:
    """The secrets in a text column as an array of (kind, start, end), in code
    points with the end exclusive. Null and empty texts have none."""

    @F.arrow_udf(SPANS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            out, texts, size = [], [], 0
            for value in batch:
                texts.append(value.as_py() or b"")
                size += len(texts[-1])
                if size > BATCH_BYTES:
                    out += scanner(rules).spans(texts)
                    texts, size = [], 0
            out += scanner(rules).spans(texts)
            yield pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in out], kind)

    return search(F.col(text).cast("binary"))


def redact(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """Replace each secret by its kind in angle brackets. Spans that overlap are
    replaced together, under the kind of the first; other text stays as it is."""
    t, s = f"`{text}`", f"`{spans}`"
    return docs.withColumn(text, F.expr(f"""
        CASE WHEN size({s}) > 0 THEN aggregate({s}, struct('' AS done, 0 AS at),
            (a, x) -> CASE WHEN x.start < a.at AND x.end <= a.at THEN a
                           WHEN x.start < a.at THEN struct(a.done AS done, x.end AS at)
                           ELSE struct(concat(a.done, substring({t}, a.at + 1, x.start - a.at), '<', x.kind, '>') AS done,
                                       x.end AS at) END,
            a -> concat(a.done, substring({t}, a.at + 1))) ELSE {t} END"""))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many credentials each document leaks, and where."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", secret_spans("text").alias("found"))
    base = [r.kind for r in BASE_RULES]
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *map(of_kind, base),
                       F.sha2(listed(F.filter("found", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"))
