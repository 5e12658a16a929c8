"""Word sequences that occur together more often than their parts suggest.

Every phrase that is frequent enough is counted exactly, in two steps:

1. Each task sums up its texts' n-grams, and the sums meet in hash partitions. There a
   Misra-Gries summary keeps a bounded number of counters: when they run out, all are
   lowered together. With more counters than the partition's occurrences divided by the
   threshold, no frequent n-gram can be lowered to nothing, so all of them survive.
2. A second pass counts the survivors, and only them, by their words.

Single words and pairs come first, since longer phrases are frequent only if every
pair of words in them is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noctua.llm.key_filter import STEP, KeyFilter, key_filter, mixed
from noctua.session import materialize

LEAST = 30  # occurrences of a phrase
LONGEST = 4  # words of a phrase
COVERED = 80  # percent of a phrase's occurrences inside one longer phrase that make it redundant
REPORTED = 2000  # phrases of a language

CHUNK_WORDS = 2_000_000
COUNTERS = 2_000_000
# Summaries go without these bits of the keys. N-grams that then look alike are told apart by the second pass.
SPARED_BITS = np.uint64(24)

_BREAK = b"\xff"  # not part of any UTF-8 text
_CLEAN = bytes(255 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal values together, and where each group starts in it."""
    order = np.argsort(values)
    ordered = values[order]
    return order, np.flatnonzero(np.append(ordered[:1] == ordered[:1], ordered[1:] != ordered[:-1]))


class Chunk:
    """Texts as numbered words. Number 0 ends every text and every piece of one."""

    def __init__(self, texts: list[np.ndarray], langs: list[str], words: list[bytes]):
        self.words = words
        self.tokens = np.concatenate(texts)
        self.langs = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
        self.lang = np.repeat(np.array([self.langs[x] for x in langs], np.int32), [len(t) for t in texts])

    def grams(self, longest: int, known: KeyFilter | None = None, covers: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size the positions of its n-grams and their keys. Up to the size
        that `known` covers, only n-grams that it lets pass are listed; longer ones only
        if their pairs pass."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        seeds = np.fromiter((xxhash.xxh3_64_intdigest(x) for x in self.langs), np.uint64, len(self.langs))
        at = np.flatnonzero(self.tokens)
        keys, pair = mixed(seeds[self.lang[at]] + hashes[self.tokens[at]]), np.ones(len(self.tokens), bool)
        for size in range(1, longest + 1):
            if size > 1:
                last = self.tokens[at + size - 1]
                go = (last > 0) & pair[at + size - 2]
                at, keys = at[go], mixed(keys[go] * STEP + hashes[last[go]])
            if size <= covers:
                go = known.passes(keys)
                at, keys = at[go], keys[go]
                if size == 2:
                    pair[:] = False
                    pair[at] = True
            yield size, at, keys


def chunks(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[Chunk]:
    """Texts (first column) and their languages (second) in chunks of about `limit` words."""
    texts, langs, size, numbers = [], [], 0, defaultdict(count(1).__next__, {_BREAK: 0})
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            words = ((text.as_py() or b"").translate(_CLEAN).replace(_BREAK, b" \xff ") + b" \xff").split()
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            langs.append(lang)
            size += len(words)
            if size >= limit:
                yield Chunk(texts, langs, list(numbers))
                texts, langs, size, numbers = [], [], 0, defaultdict(count(1).__next__, {_BREAK: 0})
    if texts:
        yield Chunk(texts, langs, list(numbers))


class Summary:
    """Misra-Gries counters. Every key that was counted `threshold` times is among them."""

    def __init__(self, threshold: int, counters: int = COUNTERS):
        self.threshold, self.counters, self.lowered = threshold, counters, 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) >= self.counters:
            self.merge()

    def merge(self) -> None:
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting, strict=True))
        self.waiting.clear()
        order, starts = groups(keys)
        self.keys = keys[order[starts]]
        self.counts = np.add.reduceat(counts[order], starts) if len(starts) else counts
        while len(self.keys) > self.counters:
            cut = int(np.partition(self.counts, -self.counters - 1)[-self.counters - 1])
            if self.lowered + cut >= self.threshold:
                self.counters *= 2  # too few for so many occurrences
                continue
            self.lowered += cut
            left = self.counts > cut
            self.keys, self.counts = self.keys[left], self.counts[left] - cut

    def frequent(self) -> np.ndarray:
        """The keys that may have reached the threshold."""
        self.merge()
        return self.keys[self.counts + self.lowered >= self.threshold]


def frequent_grams(texts: DataFrame, sizes: range, least: int, known: KeyFilter | None = None, covers: int = 0) -> KeyFilter:
    """A filter that lets every n-gram of the sizes pass that occurs at least `least` times in a language."""
    shipped, limit = texts.sparkSession.sparkContext.broadcast(known), CHUNK_WORDS

    def rows(keys, counts=None):
        columns = [pa.array(x) for x in ((keys,) if counts is None else (keys, counts))]
        return pa.RecordBatch.from_arrays(columns, ["key", "n"][:len(columns)])

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit):
            for size, _, keys in chunk.grams(sizes[-1], shipped.value, covers):
                if size in sizes:
                    found, n = np.unique((keys >> SPARED_BITS).view(np.int64), return_counts=True)
                    yield rows(found, n)

    def survivors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(least)
        for batch in batches:
            summary.add(np.asarray(batch["key"]), np.asarray(batch["n"]))
        yield rows(summary.frequent() << np.int64(SPARED_BITS))

    return key_filter(texts.mapInArrow(summarize, "key long, n long").repartition("key").mapInArrow(survivors, "key long"))


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST,
                  longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, size, n): how often every word and phrase of up to `longest` words
    occurs, for those with `least` occurrences or more in their language. The empty
    phrase, of size 0, has the number of all words.

    A-Z are lower-cased. Words end at spaces and tabs, phrases also at `.,;:!?` and line
    breaks. A null language is `und`; null and empty texts have no words."""
    texts = docs.select(F.col(text).cast("binary"), F.coalesce(F.col(lang).cast("string"), F.lit("und")))
    short = min(2, longest)
    known = frequent_grams(texts, range(1, short + 1), least)
    if longest > short:
        known |= frequent_grams(texts, range(short + 1, longest + 1), least, known, short)
    shipped, limit = texts.sparkSession.sparkContext.broadcast(known), CHUNK_WORDS

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit):
            names = np.array(list(chunk.langs), object)
            totals = np.bincount(chunk.lang[chunk.tokens > 0], minlength=len(names))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([""] * len(names)),
                                              pa.array([0] * len(names), pa.int32()), pa.array(totals)],
                                             ["lang", "phrase", "size", "n"])
            # An n-gram is numbered by the number of its beginning and its last word.
            number = chunk.lang.astype(np.int64)
            for size, at, _ in chunk.grams(longest, shipped.value, longest):
                order, starts = groups(number[at] * len(chunk.words) + chunk.tokens[at + size - 1])
                n = np.diff(np.append(starts, len(order)))
                number[at[order]] = np.repeat(np.arange(len(n)), n)
                where = at[order[starts]]
                phrases = [b" ".join(map(chunk.words.__getitem__, t)) for t in
                           np.stack([chunk.tokens[where + i] for i in range(size)], axis=1).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[chunk.lang[where]], pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(where), size, np.int32)), pa.array(n)], ["lang", "phrase", "size", "n"])

    found = texts.mapInArrow(counted, "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase").agg(F.first("size").alias("size"), F.sum("n").alias("n")).where(
        (F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST,
                 covered: int = COVERED, top: int = REPORTED) -> DataFrame:
    """The `top` phrases of each language whose words belong together most.

    A phrase that occurs a times is cut into two parts at its weakest place, where
    2000000 a / (l + r) is least; l and r are the parts' own occurrences. Phrases of which
    `covered` percent or more stand inside one longer phrase are left out. Ties go to the
    more frequent phrase, then to the first one in byte order."""
    known = materialize(count_phrases(docs, text, lang, least, longest), "phrases")
    phrases = known.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    inside = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), "
                    "i -> array_join(slice(words, i, m), ' '))))")
    longer = (phrases.where("size > 2").select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    redundant = F.expr(f"CAST(longer AS DECIMAL(19,0)) * 100 >= CAST(a AS DECIMAL(19,0)) * {int(covered)}")
    own = phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(redundant, F.lit(False)))

    cuts = own.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    part = lambda name, n: known.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("CAST(2000000 AS DECIMAL(19,0)) * CAST(a AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) + r)"))
    left = (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    best = [F.desc("score"), F.desc("a"), "phrase"]
    # A language's phrases are first ranked in parts, so that one task sees a bounded number of them.
    part_of = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    few = part_of.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    words = known.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of the corpus."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text"))
