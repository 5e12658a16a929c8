"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two code points chosen by its key. To find the bytes where it is
cut, UTF-8 is read eight bytes at a time: arithmetic on the whole word marks each
byte that ends a code point, the marks of a word are counted at once, a search in
the running counts finds the word of a cut, and the cut is then resolved in the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_FROM = 90  # of 100: texts whose third draw is at least this stay as they are
SUFFIX_FIRST_BELOW = 20  # of 100: texts whose fourth draw is below this start with the suffix

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)


class CodePoints:
    """Where code points end in a buffer of valid UTF-8."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) // 8 + 2) * 8, np.uint8)
        padded[:len(data)] = data
        words = padded.view("<u8")
        inside = (words >> np.uint64(7)) & ~(words >> np.uint64(6)) & _ONES  # bytes 10xxxxxx
        follows = (inside[:-1] >> np.uint64(8)) | (inside[1:] << np.uint64(56))
        self.ends = ~follows & _ONES
        self.upto = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many code points end before each byte position."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        below = self.ends[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return self.upto[word] - np.bitwise_count(self.ends[word]) + np.bitwise_count(below)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The byte position behind the code point of each number, counted from 1."""
        word = np.searchsorted(self.upto, number)
        ends = self.ends[word]
        rank = (number - self.upto[word] + np.bitwise_count(ends)).astype(np.uint64)
        running = ends * _ONES  # byte i: the ends in bytes 0 to i
        reached = ((running | _HIGH) - rank * _ONES) & _HIGH
        return word * 8 + 9 - np.bitwise_count(reached)


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int, int, bytes, bytes, bytes]]:
    """For each text its number n of code points, the code points of prefix and middle,
    and the three parts. The cuts are the draws modulo n + 1, the smaller one first."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    points = CodePoints(data)
    base = points.before(offsets)
    n = np.diff(base)
    cuts = np.sort(np.stack([first % (n + 1), second % (n + 1)]), axis=0)
    at = np.where(cuts > 0, points.after(np.maximum(base[:-1] + cuts, 1)), offsets[:-1])
    raw = data.tobytes()
    for size, (a, b), start, x, y, stop in zip(n.tolist(), cuts.T.tolist(), offsets[:-1].tolist(), *at.tolist(),
                                               offsets[1:].tolist(), strict=True):
        yield size, a, b - a, raw[start:x], raw[x:y], raw[y:stop]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Add n (code points), form, prefix_chars, middle_chars and output to the rows.

    Form `psm` is prefix, suffix, middle and `spm` suffix, prefix, middle, each part
    behind its marker. A text that is empty or contains a marker stays `plain`, as do
    a tenth of the others; its output is the text and it has no parts. All choices
    follow from the seed and the key, so equal keys are treated alike. A null text
    counts as empty and a null key as an empty one. Existing columns with these names
    are replaced.
    """

    @F.arrow_udf("struct<n:long,prefix_chars:long,middle_chars:long,output:string>")
    def arrange(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        for texts, forms, first, second in batches:
            sizes, before, inside, outputs = [], [], [], []
            cut = cut_texts(texts, *(np.asarray(x).astype(np.int64) for x in (first, second)))
            for form, (n, a, b, prefix, middle, suffix) in zip(forms.to_pylist(), cut, strict=True):
                sizes.append(n)
                before.append(None if form == "plain" else a)
                inside.append(None if form == "plain" else b)
                parts = {"plain": (prefix, middle, suffix), "psm": (marks[0], prefix, marks[1], suffix, marks[2], middle),
                         "spm": (marks[1], suffix, marks[0], prefix, marks[2], middle)}[form]
                outputs.append(b"".join(parts))
            yield pa.StructArray.from_arrays(
                [*(pa.array(x, pa.int64()) for x in (sizes, before, inside)), pa.array(outputs, pa.binary()).cast(pa.string())],
                ["n", "prefix_chars", "middle_chars", "output"])

    draws = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(draws, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (F.when((whole == "") | marked | (h[2] % 100 >= PLAIN_FROM), "plain")
            .when(h[3] % 100 < SUFFIX_FIRST_BELOW, "spm").otherwise("psm"))
    made = ("n", "form", "prefix_chars", "middle_chars", "output")
    return (docs.select(F.struct("*").alias("row"), whole.alias("whole"), form.alias("form"), h[0].alias("h1"), h[1].alias("h2"))
            .withColumn("made", arrange("whole", "form", "h1", "h2"))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in made],
                    "made.n", "form", "made.prefix_chars", "made.middle_chars", "made.output"))


def restored_text(output: str = "output", form: str = "form"):
    """The original text of a column of outputs."""
    part = lambda start, stop: F.regexp_extract(output, f"(?s)^.*?{start}(.*?){stop}", 1)
    prefix = F.when(F.col(form) == "psm", part(PREFIX, SUFFIX)).otherwise(part(PREFIX, MIDDLE))
    suffix = F.when(F.col(form) == "psm", part(SUFFIX, MIDDLE)).otherwise(part(SUFFIX, PREFIX))
    middle = F.substring_index(output, MIDDLE, -1)
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, middle, suffix))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut, with digests of what a model reads and of the text restored from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"))
