"""A positional inverted index over a corpus, and the benchmark phrases in it.

The index is a table of segments. A segment holds the postings of a bounded
number of words: for every distinct word the ascending positions at which it
stands, over all documents of the segment, with a gap between documents that
no phrase crosses. A phrase is found by intersecting the position lists of its
words, each shifted by the word's place in the phrase, from the rarest word
on, so the lists of frequent words are hardly touched.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.session import materialize

SEGMENT_WORDS = 2_000_000
GAP = 64
WINDOW = 13
BLOCK_CHARS = 20_000_000

_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def _segment(ids: list, texts: list[list[int]], words: dict) -> dict:
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + GAP)])
    token = np.concatenate([np.zeros(0, np.int64), *texts])
    place = np.arange(len(token)) + np.repeat(np.arange(len(texts)) * GAP, sizes)
    order = np.sort(token << 32 | place)
    ends = np.cumsum(np.bincount(token, minlength=len(words)))
    return {"ids": ids, "starts": starts[:-1], "sizes": sizes, "words": list(words), "ends": ends,
            "positions": (order & 0xFFFFFFFF).astype("<u4").tobytes()}


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment. Every document is in exactly one segment, those with
    null or empty texts included (they have no words); repeated rows are
    indexed as often as they occur. The key may have any type and be null."""
    schema = (f"segment long, ids array<{docs.schema[key].dataType.simpleString()}>, starts array<long>, "
              "sizes array<long>, words array<binary>, ends array<long>, positions binary")

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        number = count(TaskContext.get().partitionId() << 32)
        kinds = None

        def row():
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip([next(number), *_segment(ids, texts, words).values()], kinds, strict=True)],
                ["segment", "ids", "starts", "sizes", "words", "ends", "positions"])

        ids, texts, words, size = [], [], defaultdict(count().__next__), 0
        for batch in batches:
            longs = pa.list_(pa.int64())
            kinds = [pa.int64(), pa.list_(batch.schema.field(0).type), longs, longs, pa.list_(pa.binary()), longs, pa.binary()]
            for i, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                w = words_of(value.as_py())
                ids.append(i)
                texts.append(np.fromiter(map(words.__getitem__, w), np.int64, len(w)))
                size += len(w) + GAP
                if size >= SEGMENT_WORDS:
                    yield row()
                    ids, texts, words, size = [], [], defaultdict(count().__next__), 0
        if ids:
            yield row()

    return docs.select(F.col(key), F.col(text).cast("binary")).mapInArrow(segments, schema)


class Segment:
    """The postings of one index row."""

    def __init__(self, row: dict, vocabulary: pa.Array):
        ends = np.asarray(row["ends"].values)
        self.at = np.concatenate([[0], ends])
        self.positions = np.frombuffer(row["positions"].as_py(), "<u4").astype(np.int64)
        found = pc.index_in(vocabulary, value_set=row["words"].values)
        self.slot = np.asarray(found.fill_null(-1))
        sizes = np.append(np.diff(self.at), 0)
        self.frequency = sizes[self.slot]

    def postings(self, term: int) -> np.ndarray:
        slot = self.slot[term]
        return self.positions[self.at[slot]:self.at[slot + 1]]

    def phrase(self, terms: np.ndarray) -> np.ndarray:
        """Positions at which the terms stand one after the other."""
        order = np.argsort(self.frequency[terms], kind="stable")
        starts = self.postings(terms[order[0]]) - order[0]
        for i in order[1:]:
            if not len(starts):
                break
            listed = self.postings(terms[i])
            k = np.searchsorted(listed, starts + i)
            starts = starts[listed[np.minimum(k, len(listed) - 1)] == starts + i]
        return starts

    def near(self, terms: np.ndarray, reach: int) -> np.ndarray:
        """Positions of the rarest term that have all others within `reach` words."""
        order = np.argsort(self.frequency[terms], kind="stable")
        centres = self.postings(terms[order[0]])
        for i in order[1:]:
            if not len(centres):
                break
            listed = self.postings(terms[i])
            k = np.minimum(np.searchsorted(listed, centres - reach), len(listed) - 1)
            centres = centres[np.abs(listed[k] - centres) <= reach]
        return centres


def find_phrases(index: DataFrame, items: list[tuple[str | None, bytes | None]], window: int = WINDOW,
                 reach: int = 2 * WINDOW) -> DataFrame:
    """Where windows of the items occur: for every indexed document its key, n_words,
    `hits` (disjoint word ranges covered by exact windows), `items` (keys of the
    items with an exact window) and `near_items` (those with all words of a window
    within `reach` words of its rarest one, in any order).

    A window is `window` consecutive words of an item, or all words of a shorter
    one. Items without words match nothing. `items` goes to every task, so pass
    large benchmarks in blocks.
    """
    if reach >= GAP:
        raise ValueError(f"reach must be below {GAP}")
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    phrases = [(name, np.array([numbers[w] for w in words_of(text)], np.int64)) for name, text in items]
    # Equal windows of several items are searched once.
    wanted: dict[tuple, set] = defaultdict(set)
    for name, terms in phrases:
        for i in range(max(1, len(terms) - window + 1) if len(terms) else 0):
            wanted[tuple(terms[i:i + window])].add(name)
    vocabulary = list(numbers)
    shipped = index.sparkSession.sparkContext.broadcast((vocabulary, list(wanted.items())))
    key_type = index.schema["ids"].dataType.elementType.simpleString()
    schema = (f"segment long, ordinal int, key {key_type}, n_words long, hits array<struct<start:int,end:int>>, "
              "items array<string>, near_items array<string>")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, windows = shipped.value
        terms_of = pa.array(names, pa.binary())
        for batch in batches:
            for row in batch.to_struct_array():
                yield _matches(row, terms_of, windows, reach)

    return index.mapInArrow(search, schema)


def _matches(row: pa.StructScalar, vocabulary: pa.Array, windows: list, reach: int) -> pa.RecordBatch:
    segment = Segment(row, vocabulary)
    starts, sizes = np.asarray(row["starts"].values), np.asarray(row["sizes"].values)
    edges = np.zeros(int(starts[-1] + sizes[-1]) + 2, np.int32)
    items, near = [[set() for _ in starts] for _ in range(2)]
    for terms, names in windows:
        terms = np.array(terms)
        if not segment.frequency[terms].all():
            continue
        exact = segment.phrase(terms)
        np.add.at(edges, exact, 1)
        np.add.at(edges, exact + len(terms), -1)
        for found, places in ((items, exact), (near, segment.near(terms, reach))):
            for doc in np.unique(np.searchsorted(starts, places, side="right") - 1):
                found[doc] |= names
    covered = np.diff(np.concatenate([[0], np.cumsum(edges) > 0, [0]]).astype(np.int8))
    hits: list[list] = [[] for _ in starts]
    for a, b in zip(np.flatnonzero(covered > 0), np.flatnonzero(covered < 0), strict=True):
        doc = int(np.searchsorted(starts, a, side="right")) - 1
        hits[doc].append({"start": int(a - starts[doc]), "end": int(b - starts[doc])})
    listed = lambda sets: pa.array([sorted(x for x in s if x is not None) for s in sets], pa.list_(pa.string()))
    return pa.RecordBatch.from_arrays(
        [pa.array([row["segment"].as_py()] * len(starts), pa.int64()), pa.array(range(len(starts)), pa.int32()),
         row["ids"].values, pa.array(sizes),
         pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), listed(items), listed(near)],
        ["segment", "ordinal", "key", "n_words", "hits", "items", "near_items"])


def benchmark_blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[list]:
    """The benchmark's items in lists of bounded size, so that any benchmark fits."""
    block, size = [], 0
    for row in benchmark.select(F.col(key).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        block.append((row[0], None if row[1] is None else bytes(row[1])))
        size += len(row[1] or b"") + 50
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block or size == 0:
        yield block


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document: the key, n_words, n_hit (words inside an exact benchmark
    window), `items` and `near_items` as in find_phrases, and `contaminated`: at
    least a twentieth of the words are hit. Benchmark items with a null key count
    for n_hit but are not listed."""
    index = materialize(build_index(docs, key, text), "phrase_index")
    found = [find_phrases(index, block) for block in benchmark_blocks(benchmark, item_key, item_text)]
    rows = found[0]
    if len(found) > 1:
        for more in found[1:]:
            rows = rows.unionByName(more)
        gathered = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
        rows = rows.groupBy("segment", "ordinal").agg(
            F.any_value("key").alias("key"), F.any_value("n_words").alias("n_words"),
            *map(gathered, ("hits", "items", "near_items")))
    n_hit = F.expr("aggregate(hits, struct(0L AS n, 0 AS at), (a, h) -> struct("
                   "a.n + greatest(0, h.end - greatest(h.start, a.at)) AS n, greatest(h.end, a.at) AS at), a -> a.n)")
    return (rows.withColumn("n_hit", n_hit)
            .select(F.col("key").alias(key), "n_words", "n_hit", "items", "near_items",
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents quote benchmark items, and how much of each is quoted."""
    rows = contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
                       F.size("near_items").cast("long").alias("n_near_items"))
