"""Documents that share most of their word n-grams, through signature trees.

1. Each text becomes its set of n-gram hashes; equal sets are one class.
2. Classes whose sets may be similar meet in a family: min-hash bands make
   similar sets share a bucket, and buckets that share a class are joined. The
   number of bands follows from the accepted chance of missing a similar pair.
3. Inside a family a signature tree holds, per node, the OR of its sets' token
   bitmaps and the range of their sizes. Two trees (or one with itself) are
   walked together; a pair of nodes is left out as soon as the largest overlap
   that its bitmaps and sizes allow is too small. What remains is counted exactly.

Large families are dealt out in blocks and joined block against block, so no
task holds more than two blocks. Copies are never expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.operators.components import components
from noctua.operators.joins import broadcast_if_small
from noctua.session import materialize

WORDS_PER_SHINGLE = 5
SIMILARITY = 0.75
MISSED = 1e-9  # accepted chance that a similar pair shares no bucket
BAND_ROWS = 4
BLOCK_SETS = 4096
BLOCK_SHINGLES = 2_000_000
LEAF_SETS = 32
BITMAP_WORDS = 64

_STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None, size: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """The distinct 64-bit hashes of a text's word n-grams, ascending, with A-Z in
    lower case. A text of fewer words is one n-gram; one without words has none."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    k = min(size, len(words))
    total = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        total = total * _STEP + values[i:len(words) - k + 1 + i]
    return np.unique(_mixed(total))


def band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One bucket key per band: a hash of BAND_ROWS minima under different orders."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        least = np.minimum(least, (factors[:, None] * shingles[None, i:i + 1024]).min(axis=1))
    rows = least.reshape(-1, BAND_ROWS)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = _mixed(keys * _STEP + rows[:, i])
    return keys.view(np.int64)


class SignatureTree:
    """Sets in leaves, with bitmaps and size ranges that bound every overlap below."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.tokens = np.concatenate(sets)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        bits = np.zeros((len(sets), BITMAP_WORDS * 64), bool)
        bits[np.repeat(np.arange(len(sets)), sizes), self.tokens % (BITMAP_WORDS * 64)] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        # Distinct tokens on one bit: how far a bitmap can understate an overlap.
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1)
        self.levels = [(bitmaps, hidden, sizes, sizes)]
        width = LEAF_SETS
        while len(self.levels[-1][0]) > 1:
            maps, extra, low, high = self.levels[-1]
            at = np.arange(0, len(maps), width)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.maximum.reduceat(extra, at),
                                np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))
            width = 4

    def children(self, level: int, node: int) -> range:
        width = LEAF_SETS if level == 1 else 4
        return range(node * width, min((node + 1) * width, len(self.levels[level - 1][0])))


def _possible(tree: SignatureTree, level: int, node, other: SignatureTree, other_level: int, peer,
              similarity: float) -> np.ndarray:
    """Whether sets below the nodes can be similar, by their largest possible overlap."""
    maps, extra, low, high = (x[node] for x in tree.levels[level])
    peer_maps, peer_extra, peer_low, peer_high = (x[peer] for x in other.levels[other_level])
    shared = np.bitwise_count(maps & peer_maps).sum(axis=-1)
    overlap = np.minimum(np.minimum(high, peer_high), shared + np.minimum(extra, peer_extra))
    return overlap * (1 + similarity) >= similarity * (low + peer_low) - 1e-6


def similar_sets(tree: SignatureTree, other: SignatureTree, n_tokens: int, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Walk two trees together. Yields a set of the first with its similar sets of
    the second; with one tree given twice each pair comes once."""
    mark = np.zeros(n_tokens, bool)
    same, top, other_top = tree is other, len(tree.levels) - 1, len(other.levels) - 1
    open_pairs = [(top, 0, other_top, 0)]
    while open_pairs:
        level, node, other_level, peer = open_pairs.pop()
        if same and level == other_level and peer < node:
            continue
        if not _possible(tree, level, node, other, other_level, peer, percent / 100):
            continue
        if level > 1 or other_level > 1:
            lower = tree.children(level, node) if level >= other_level else [node]
            peers = other.children(other_level, peer) if other_level >= level else [peer]
            a, b = level - (level >= other_level), other_level - (other_level >= level)
            open_pairs += [(a, i, b, j) for i in lower for j in peers]
            continue
        members = tree.children(1, node) if level else range(1)
        peers = other.children(1, peer) if other_level else range(1)
        for i in members:
            first = max(peers.start, i + 1) if same else peers.start
            if first >= peers.stop:
                continue
            near = first + np.flatnonzero(_possible(tree, 0, i, other, 0, slice(first, peers.stop), percent / 100))
            if not len(near):
                continue
            own = tree.tokens[tree.starts[i]:tree.starts[i + 1]]
            mark[own] = True
            begin, end = other.starts[near[0]], other.starts[near[-1] + 1]
            running = np.concatenate([[0], np.cumsum(mark[other.tokens[begin:end]])])
            both = running[other.starts[near + 1] - begin] - running[other.starts[near] - begin]
            mark[own] = False
            union = len(own) + other.starts[near + 1] - other.starts[near] - both
            linked = near[100 * both >= percent * union]
            if len(linked):
                yield i, linked


def join_family(sets: list[np.ndarray], copies: np.ndarray, second: np.ndarray | None,
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set of a family: the number of documents in other sets that it links
    to, and the first set it is connected with. `second` marks the sets of a second
    block; then only links between the two blocks count."""
    sizes = np.array([len(s) for s in sets])
    words, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    tokens = np.split(tokens, np.cumsum(sizes)[:-1])
    # Sets with the same smallest hash are often alike and share leaves.
    order = np.lexsort([sizes, [s[0] for s in sets]])
    blocks = [order] if second is None else [order[~second[order]], order[second[order]]]
    links, first = np.zeros(len(sets), np.int64), np.arange(len(sets))
    if all(map(len, blocks)):
        trees = [SignatureTree([tokens[i] for i in b], sizes[b]) for b in blocks]
        for i, found in similar_sets(trees[0], trees[-1], len(words), percent):
            one, others = blocks[0][i], blocks[-1][found]
            links[one] += copies[others].sum()
            links[others] += copies[one]
            roots = np.unique(np.append(first[others], first[one]))
            if len(roots) > 1:
                first[np.isin(first, roots)] = roots[0]
    return links, first


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    size: int = WORDS_PER_SHINGLE) -> DataFrame:
    """Per document: the key, n_shingles, n_links (documents whose n-gram sets have a
    Jaccard similarity of at least `similarity`, in whole percents) and component_id
    (the smallest key reachable over links, its own included).

    Documents without words, null texts among them, are linked with nothing. Equal
    texts always link. The key must identify a document; a row that occurs twice
    counts as two documents. Other columns are not read.
    """
    spark, percent = docs.sparkSession, round(100 * similarity)
    bands = math.ceil(math.log(MISSED) / math.log(1 - similarity ** BAND_ROWS)) if similarity < 1 else 1
    factors = np.random.default_rng(7).integers(0, 1 << 63, bands * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), size) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([band_keys(s, factors) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["key", "n_shingles", "set_id", "bands"])

    signed = materialize(source.mapInArrow(
        signatures, f"key {kind}, n_shingles long, set_id binary, bands array<long>"), "signatures")
    classes = materialize(signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands")), "classes")

    in_bucket = classes.select("key", F.explode("bands").alias("bucket"))
    hubs = in_bucket.groupBy("bucket").agg(F.min("key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    families = components(in_bucket.join(hubs, "bucket").select(F.col("key").alias("a"), F.col("hub").alias("b")))
    members = classes.drop("bands", "set_id").join(
        families.select(F.col("node").alias("key"), F.col("component").alias("family")), "key")
    linked, whole = _join_families(source, materialize(members, "members"), kind, size, percent)
    if not whole:
        found = components(linked.select(F.col("key").alias("a"), F.col("root").alias("b")))
        linked = (linked.groupBy("key").agg(F.sum("links").alias("links"))
                  .join(found.withColumnsRenamed({"node": "key", "component": "root"}), "key", "left"))
    of_class = (classes.select("set_id", "key", "copies").join(linked, "key", "left")
                .select("set_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                        F.coalesce("root", "key").alias("component_id")))
    return (signed.drop("bands").join(of_class, "set_id", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id")))


def _join_families(source: DataFrame, members: DataFrame, kind: str, size: int,
                   percent: int) -> tuple[DataFrame, bool]:
    """The links inside every family, and whether each family was joined in one piece."""
    weights = members.groupBy("family").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("w"))
    blocks = weights.select("family", F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("w") / BLOCK_SHINGLES)).alias("blocks"))
    most, total = blocks.agg(F.max("blocks")).first()[0] or 1, members.agg(F.sum("n_shingles")).first()[0] or 1
    # Small families share a task; a block of a large one meets each of the others in a task of its own.
    packs = math.ceil(total / BLOCK_SHINGLES) * 2
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    pairs = F.when(F.col("blocks") > 1, F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda o: F.struct(
        F.least(own, o).alias("i"), F.greatest(own, o).alias("j"), F.xxhash64("family").alias("pack")))).otherwise(
        F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"),
                         F.pmod(F.xxhash64("family"), F.lit(packs)).alias("pack"))))
    dealt = members.join(blocks, "family").select("key", "family", "copies", own.alias("block"), pairs.alias("pairs"))
    dealt, _ = broadcast_if_small(materialize(dealt, "dealt"))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shingle_set(t.as_py(), size).tobytes() for t in batch.column("text")], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", found)

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("key", "ascending")]).combine_chunks()
        # A document that occurs twice is one set here; its copies are counted already.
        new = pc.not_equal(table["key"][1:], table["key"][:-1]).combine_chunks()
        table = table.filter(pa.concat_arrays([pa.array([True]), new])).combine_chunks()
        keys, family = table["key"].combine_chunks(), table["family"].combine_chunks().dictionary_encode().indices
        cuts = [0, *(np.flatnonzero(np.diff(np.asarray(family))) + 1).tolist(), len(table)]
        copies, block = np.asarray(table["copies"]), np.asarray(table["block"])
        links, roots = [], []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own = [np.frombuffer(s.as_py(), np.uint64) for s in table["text"][a:b]]
            second = block[a:b] == table["j"][a].as_py() if table["i"][a].as_py() != table["j"][a].as_py() else None
            count, first = join_family(own, copies[a:b], second, percent)
            links.append(count)
            roots.append(first + a)
        return pa.table({"key": keys, "links": np.concatenate(links), "root": keys.take(pa.array(np.concatenate(roots)))})

    columns = f"key {kind}, text binary, family {kind}, copies long, block long, pairs array<struct<i:long,j:long,pack:long>>"
    rows = source.join(dealt, "key").select("key", "text", "family", "copies", "block", "pairs").mapInArrow(sets, columns)
    linked = (rows.select("key", "text", "family", "copies", "block", F.inline("pairs"))
              .groupBy("pack", "i", "j").applyInArrow(join, f"key {kind}, links long, root {kind}"))
    return linked, most == 1


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies or near copies of each other."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
