"""Scoring texts with a word n-gram model that backs off to shorter contexts.

The model is a weighted automaton. Its states are the contexts that training saw. A
state has an arc for every word seen after it, with the word's smoothed probability, and
a failure arc to the next shorter context, with the share kept back for unseen words.
One pass from left to right carries the state along each text and adds up the logarithms.

The counts do not fit one machine. The texts are dealt into blocks,
and each block sends the distinct n-grams it holds, packed as sorted 64-bit
hashes, to the tasks that count them over the whole corpus. The totals come
back to the blocks in the same order, so each block builds exactly the part of the
automaton that its own texts can reach.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.key_filter import free_shuffles
from noctua.session import materialize

ORDER = 3
BLOCK_BYTES = 8 << 20
PART_BYTES = 8 << 20
AUTOMATON_TOKENS = 300_000  # after as many tokens of a block, the next text gets a new automaton

# Powers tried for how the number of different followers grows with a context's count.
POWERS = np.linspace(0, 1, 51)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(xxhash.xxh3_64_intdigest(b" "))  # no word is a space
_START = np.uint64(xxhash.xxh3_64_intdigest(b"  "))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def _distinct(codes: np.ndarray) -> np.ndarray:
    """Sorted, each once. np.unique hashes whole numbers first, which takes far longer here."""
    codes = np.sort(codes)
    return codes[np.concatenate([[True], codes[1:] != codes[:-1]])] if len(codes) else codes


class Grams:
    """The n-grams of a block of texts, each text followed by an end token."""

    def __init__(self, texts: pa.ChunkedArray, order: int):
        rows = []
        for t in texts:
            words = (t.as_py() or b"").lower().split()
            rows.append(np.append(np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words)), _END))
        self.sizes = np.array([len(r) for r in rows])
        self.first = np.cumsum(self.sizes) - self.sizes
        tokens = np.concatenate(rows)
        self.starts = np.zeros(len(tokens), bool)
        self.starts[self.first] = True
        self.codes = [tokens]
        for _ in range(order - 1):
            context = np.roll(self.codes[-1], 1)
            context[self.first] = _START
            code = context * _STEP + tokens
            code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            self.codes.append(code ^ (code >> np.uint64(32)))
        self.distinct = [_distinct(c) for c in self.codes]


def _squeezed(values: bytes) -> bytes:
    """Short codes for frequent bytes and for runs. There is nothing else to gain from."""
    squeeze = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return squeeze.compress(values) + squeeze.flush()


def _packed(n: int, codes: np.ndarray, shift: int) -> bytes:
    """The sorted codes of one part. Words travel as 8 bytes. Of longer n-grams go the 48
    bits after those that the part stands for, so two of them are taken for one less than
    once in 10^14 pairs. The first 16 of these rise slowly and are sent as steps."""
    if n == 1:
        return codes.tobytes()
    short = (codes << np.uint64(64 - shift)) >> np.uint64(16)
    steps = np.diff(short >> np.uint64(32), prepend=np.uint64(0)).astype("<u2")
    halves = steps.view(np.uint8).reshape(-1, 2).T  # all low bytes, then the high ones
    return short.astype("<u4").tobytes() + _squeezed(halves.tobytes())


def _unpacked(n: int, packed: bytes, size: int) -> np.ndarray:
    if n == 1:
        return np.frombuffer(packed, np.uint64)
    halves = np.frombuffer(zlib.decompress(packed[4 * size:]), np.uint8).reshape(2, -1)
    high = np.cumsum(halves[0] + 256 * halves[1].astype(np.uint64), dtype=np.uint64)
    return (high << np.uint64(32)) + np.frombuffer(packed, "<u4", size)


def _short_counts(counts: np.ndarray) -> bytes:
    """Counts as one byte each, most of them equal. Those from 255 on follow in full."""
    return _squeezed(np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype("<u8").tobytes())


def _full_counts(packed: bytes, size: int) -> np.ndarray:
    packed = zlib.decompress(packed)
    counts = np.frombuffer(packed, np.uint8, size).astype(np.uint64)
    counts[counts == 255] = np.frombuffer(packed[size:], "<u8")
    return counts


def _requests(table: pa.Table, order: int, shift: int) -> pa.Table:
    """A block's distinct n-grams and how often its training texts hold each, cut
    by their leading bits."""
    grams = Grams(table["text"], order)
    train = np.repeat(np.asarray(table["train"]), grams.sizes)
    out = []
    for n, (codes, distinct) in enumerate(zip(grams.codes, grams.distinct, strict=True), 1):
        held = np.sort(codes[train])
        counts = np.searchsorted(held, distinct, "right") - np.searchsorted(held, distinct)
        parts = (distinct >> np.uint64(shift)).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
        out += [(n, int(parts[a]), b - a, _packed(n, distinct[a:b], shift), _short_counts(counts[a:b]))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    n, part, sizes, codes, counts = zip(*out, strict=True)
    return pa.table({"n": pa.array(n, pa.int32()), "part": pa.array(part, pa.int64()), "size": pa.array(sizes, pa.int32()),
                     "block": pa.array([table["block"][0].as_py()] * len(out), pa.int64()), "codes": codes, "counts": counts})


def _totals(table: pa.Table) -> pa.Table:
    """Counts over all blocks for one part, returned to each block in its own order."""
    n = table["n"][0].as_py()
    codes = [_unpacked(n, x.as_py(), size.as_py()) for x, size in zip(table["codes"], table["size"], strict=True)]
    counts = np.concatenate([_full_counts(x.as_py(), len(c)) for x, c in zip(table["counts"], codes, strict=True)])
    distinct, place = np.unique(np.concatenate(codes), return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)
    sent = np.split(totals[place], np.cumsum([len(c) for c in codes])[:-1])
    once = [1] + [0] * (len(codes) - 1)
    seen = totals[totals > 0].astype(np.float64)
    powers = [[float((seen ** p).sum()) for p in POWERS], *[None] * (len(codes) - 1)]
    return pa.table({"n": table["n"], "part": table["part"], "block": table["block"], "counts": [_short_counts(s) for s in sent],
                     "size": table["size"],
                     "types": pa.array(np.array(once) * int((totals > 0).sum()), pa.int64()),
                     "tokens": pa.array(np.array(once) * int(totals.sum()), pa.int64()),
                     "powers": pa.array(powers, pa.list_(pa.float64()))})


class Automaton:
    """The states and arcs that some neighbouring texts of a block can reach.

    State 0 has no context. The next ones are the starts of a text, one for each length
    of context, then come the block's n-grams, shortest first. `counts` holds the training
    count of every distinct n-gram, `growth` the power of its count that a context of each
    length keeps back for words it hasn't seen.
    """

    def __init__(self, grams: Grams, tokens: slice, counts: list[np.ndarray], growth: list[float], word_chance: np.ndarray,
                 n_train: int):
        order = len(counts)
        places = [np.searchsorted(d, c[tokens]) for d, c in zip(grams.distinct, grams.codes, strict=True)]
        starts = grams.starts[tokens]
        self.words, self.n_words = places[0], len(grams.distinct[0])
        self.start = order - 1 if n_train else 0
        base = order + np.cumsum([0, *(len(d) for d in grams.distinct[:-1])])
        fail, passed_on = np.zeros(base[-1], np.int64), np.zeros(base[-1])

        def add_failures(states, to, seen, power):
            fail[states] = to
            passed_on[states] = power * np.log10(seen) - np.log10(seen + seen ** power)

        for length, power in enumerate(growth, 1):
            add_failures(length, length - 1, float(max(n_train, 1)), power)
        known = np.flatnonzero(counts[0] > 0)
        target = np.zeros(self.n_words, np.int64)
        if growth:
            target[known] = base[0] + known
            add_failures(base[0] + known, 0, counts[0][known], growth[0])
        keys, chances, targets, chance = [np.arange(self.n_words)], [word_chance], [target], word_chance
        for n, power in enumerate(growth, 2):
            at = np.full(len(grams.distinct[n - 1]), -1)
            at[places[n - 1]] = np.arange(len(self.words))  # any place of the n-gram shows its parts
            known = np.flatnonzero((counts[n - 1] > 0) & (at >= 0))
            at, count = at[known], counts[n - 1][known]
            context, shorter = places[n - 2][at - 1], places[n - 2][at]
            source = np.where(starts[at], n - 1, base[n - 2] + context)
            seen = np.where(starts[at], n_train, counts[n - 2][context])
            longer = np.zeros(len(grams.distinct[n - 1]))
            longer[known] = (count + seen ** power * chance[shorter]) / (seen + seen ** power)
            if n < order:
                add_failures(base[n - 1] + known, base[n - 2] + shorter, count, growth[n - 1])
            keys.append(source * self.n_words + self.words[at])
            chances.append(longer[known])
            targets.append(base[n - 1] + known if n < order else base[n - 2] + shorter)
            chance = longer
        keys = np.concatenate(keys)
        self.arcs = dict(zip(keys.tolist(), range(len(keys)), strict=True))
        # Views give plain numbers one at a time, without a list of them all.
        self.fail, self.passed_on = memoryview(fail), memoryview(passed_on)
        self.chances, self.targets = memoryview(np.log10(np.concatenate(chances))), memoryview(np.concatenate(targets))

    def score(self, first: int, size: int) -> float:
        """Log10 probability of the text with `size` tokens from `first` on, counted from the first text's."""
        find, n_words, state, total = self.arcs.get, self.n_words, self.start, 0.0
        for word in self.words[first:first + size].tolist():
            while (arc := find(state * n_words + word)) is None:
                total += self.passed_on[state]
                state = self.fail[state]
            total += self.chances[arc]
            state = self.targets[arc]
        return total


def _scores(texts: pa.Table, totals: pa.Table, growth: list[float], types: int, tokens: int,
            n_train: int) -> pa.Table:
    """Score a block's texts by the counts of their n-grams over the whole corpus."""
    grams = Grams(texts["text"], len(growth) + 1)
    totals = totals.sort_by([("n", "ascending"), ("part", "ascending")])
    counts = []
    for n in range(1, len(growth) + 2):
        own = totals.filter(pc.equal(totals["n"], n))
        counts.append(np.concatenate([_full_counts(x.as_py(), size.as_py()) for x, size in
                                      zip(own["counts"], own["size"], strict=True)]).astype(np.float64))
    word_chance = (counts[0] + 0.5) / (tokens + 0.5 * (types + 1))
    words = np.searchsorted(grams.distinct[0], grams.codes[0])
    per_text = lambda by_word: np.add.reduceat(by_word[words], grams.first)
    scores, ends = [], grams.first + grams.sizes
    for texts_near in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(grams.first // AUTOMATON_TOKENS)) + 1):
        begin = int(grams.first[texts_near[0]])
        model = Automaton(grams, slice(begin, int(ends[texts_near[-1]])), counts, growth, word_chance, n_train)
        scores += [model.score(int(grams.first[i]) - begin, int(grams.sizes[i])) for i in texts_near]
    return pa.table({"key": texts["key"], "train": texts["train"], "n_tokens": grams.sizes.astype(np.int64),
                     "n_known": per_text((counts[0] > 0).astype(np.int64)),
                     "train_tokens": np.full(len(grams.sizes), tokens), "base_score": per_text(np.log10(word_chance)),
                     "score": scores})


def score_texts(docs: DataFrame, train: str, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Score every text with a model of the rows for which the boolean column `train` holds.

    Returns the key, train, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by word counts alone) and score (by the n-gram
    model). Each text ends with one token of its own; a null text is empty. Words
    are compared in lower case for A-Z. Repeated rows count as often as they occur;
    a null `train` is false. Without training rows every token has the same chance.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"),
                       F.coalesce(F.col(train), F.lit(False)).alias("train"))
    size, n_train = rows.agg(F.sum(F.octet_length("text")), F.count_if("train")).first()
    blocks = max(1, math.ceil((size or 0) / BLOCK_BYTES))
    shift = 64 - max(1, math.ceil(math.log2(max(2, (size or 0) / PART_BYTES))))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", F.octet_length("text")), F.lit(blocks)))

    totals = materialize(
        rows.groupBy("block").applyInArrow(lambda t: _requests(t, order, shift),
                                           "n int, part long, size int, block long, codes binary, counts binary")
        .groupBy("n", "part").applyInArrow(_totals, "n int, part long, block long, counts binary, size int, types long, tokens long, "
                                                "powers array<double>"),
        "ngram_totals")
    free_shuffles(docs.sparkSession)
    per_order = {r.n: r for r in totals.groupBy("n").agg(F.sum("types").alias("types"), F.sum("tokens").alias("tokens")).collect()}
    types, tokens = (per_order[1].types, per_order[1].tokens) if per_order else (0, 0)
    sums: dict[int, dict[int, float]] = {n: {} for n in per_order}
    for r in totals.select("n", F.posexplode("powers")).groupBy("n", "pos").agg(F.sum("col").alias("total")).collect():
        sums[r.n][r.pos] = r.total
    # A context keeps back as much as it has different followers, taken as a power of
    # its count: the power that gives the number of different longer n-grams in all.
    growth = [float(np.interp(per_order[n + 1].types, [sums[n][i] for i in range(len(POWERS))], POWERS))
              for n in range(1, order)] if per_order else [0.0] * (order - 1)
    return rows.groupBy("block").cogroup(totals.select("n", "part", "block", "counts", "size").groupBy("block")).applyInArrow(
        lambda a, b: _scores(a, b, growth, types, tokens, n_train),
        f"key {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("key", key)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of four fifths of the corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("learn", F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
    return (score_texts(docs, "learn").withColumn("held_out", ~F.col("train"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
