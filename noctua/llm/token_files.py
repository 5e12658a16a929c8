"""Token ids of a corpus as flat binary files that training reads by memory map.

Each partition of the key-ordered documents becomes three files: the ids one
after the other as unsigned integers of 2 or 4 bytes, the 64-bit offset at
which each document begins (and the end), and the documents' 64-bit keys.
manifest.json lists the partitions in order with their base, the number of
ids before them, which is the prefix sum of the partitions' sizes.

Memory maps need a folder that every executor sees under the same path, such
as a network mount.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.piece_cache import PieceCache
from noctua.session import run_folder

END_ID = 2


def mounted(folder: str) -> Path:
    """The local path of a shared folder."""
    path = folder.removeprefix("file://") if folder.startswith("file://") else folder.removeprefix("file:")
    if "://" in path:
        raise ValueError(f"{folder} can't be memory-mapped; give a folder on a shared mount")
    return Path(path)


@lru_cache(maxsize=2)
def id_encoder(tokenizer_file: str) -> tuple[Callable[[str], bytes], str]:
    """The tokenizer as a function from text to id bytes, and the ids' type. Words
    are remembered only for byte-level tokenizers, which treat each on its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    kind = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    special = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())
    cut = json.loads(tokenizer.to_str())
    model = tokenizer.model.tokenize

    def encode(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, kind).tobytes()

    def encode_word(text: str) -> bytes:
        # The vocabulary spells a leading space as U+0120 and ASCII letters as themselves.
        if text[:1] == " " and text.isascii() and text[1:].isalpha():
            return np.array([t.id for t in model("\u0120" + text[1:])], kind).tobytes()
        return encode(text)

    rule = cut["pre_tokenizer"] or {}
    if cut["normalizer"] or rule.get("type") != "ByteLevel" or rule.get("add_prefix_space") or not rule.get("use_regex", True):
        return encode, kind
    return PieceCache(encode_word, special), kind


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> list[dict]:
    """Encode every text, append `end_id`, and write the files in ascending order
    of the key, which is a whole number; a null key raises. A null text is
    empty: one id, the end. Rows with equal keys stay next to each other.

    A task writes under names of its own and renames at the end, so one that is
    repeated after a lost executor replaces its files by equal ones. Returns the
    manifest's partitions.
    """
    target = mounted(folder)
    target.mkdir(parents=True, exist_ok=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = id_encoder(tokenizer_file)
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}"
        draft = target / f".{name}-{task.taskAttemptId()}"
        end, at, keys, sizes = np.array([end_id], kind).tobytes(), 0, [], []
        with open(f"{draft}.ids", "wb") as ids:
            for batch in batches:
                keys.append(np.asarray(batch.column(0)).astype("<i8"))
                for value in batch.column(1):
                    sizes.append(ids.write(encode(value.as_py() or "") + end) // np.dtype(kind).itemsize)
        if keys:
            np.concatenate(keys).tofile(f"{draft}.keys")
            np.concatenate([[0], np.cumsum(sizes)]).astype("<u8").tofile(f"{draft}.offsets")
            for suffix in ("ids", "keys", "offsets"):
                os.replace(f"{draft}.{suffix}", target / f"{name}.{suffix}")
            at = sum(sizes)
            yield pa.RecordBatch.from_pydict({"name": [name], "kind": [kind], "docs": [len(sizes)], "ids": [at]})
        else:
            os.remove(f"{draft}.ids")

    rows = (docs.select(F.coalesce(F.col(key).cast("long"), F.raise_error("a document has no key").cast("long")).alias("k"),
                        F.col(text).cast("string").alias("t"))
            .repartitionByRange("k").sortWithinPartitions("k")
            .mapInArrow(write, "name string, kind string, docs long, ids long").collect())
    parts = [r.asDict() for r in sorted(rows, key=lambda r: r.name)]
    for part, base in zip(parts, accumulate([p["ids"] for p in parts], initial=0), strict=False):
        part["base"] = base
    (target / "manifest.json").write_text(json.dumps(parts))
    return parts


def open_part(folder: str, part: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys, offsets and ids of a partition, memory-mapped."""
    path = mounted(folder) / part["name"]
    return tuple(np.memmap(f"{path}.{suffix}", kind, "r")
                 for suffix, kind in (("keys", "<i8"), ("offsets", "<u8"), ("ids", part["kind"])))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document: key, start (ids of all documents before it), n_tokens,
    ids_crc32 over the ids as 32-bit little-endian integers and, if asked for, ids."""
    parts = json.loads((mounted(folder) / "manifest.json").read_text())

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (json.loads(line) for batch in batches for line in batch.column(0).to_pylist()):
            keys, offsets, ids = open_part(folder, part)
            for a in range(0, len(keys), 1000):
                ends = offsets[a:a + 1001].astype(np.int64)
                texts = [ids[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)]
                out = {"key": keys[a:a + 1000], "start": ends[:-1] + part["base"], "n_tokens": np.diff(ends),
                       "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in texts]}
                if with_ids:
                    out["ids"] = [x.astype(np.int32) for x in texts]
                yield pa.RecordBatch.from_pydict(out)

    schema = "key long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    listed = spark.createDataFrame([(json.dumps(p),) for p in parts], "part string")
    return listed.repartition(max(1, len(parts))).mapInArrow(read, schema)


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                        out: str | None = None) -> DataFrame:
    """Write the documents as token files and list what the files hold."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = out or run_folder(spark, "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), out, tokenizer_file)
    return read_token_files(spark, out).withColumnRenamed("key", "doc_id")
