"""Placing rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime
size. The shards take turns and claim their next free slot until the table is
full, so all of them hold almost equally many slots, and adding or removing a
shard moves few of the others' rows. A row's slot is its key's hash modulo
the table size. The table is small whatever the data: it is broadcast, and
placing a row is one lookup without a shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def claimed_slots(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in `shards` of the shard that claimed it.

    `size` must be prime and at least the number of shards; shard names must
    differ, since a shard's preferences follow from its name alone.
    """
    if not shards or len(set(shards)) != len(shards) or size < len(shards):
        raise ValueError("give distinct shard names, no more than the table has slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % size)
        step.append(1 + int.from_bytes(digest[8:16], "big") % (size - 1))
    slots, free, turn = [-1] * size, size, 0
    while free:
        while slots[at[turn]] >= 0:
            at[turn] = (at[turn] + step[turn]) % size
        slots[at[turn]] = turn
        free -= 1
        turn = (turn + 1) % len(shards)
    return slots


def place_rows(df: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add `slot` and `shard` (the shard's name) to every row.

    Rows with equal keys share a shard, so repeated rows stay together; a null
    key has a slot of its own like any value. Columns named slot or shard are
    replaced. The key may have any type that xxhash64 takes.
    """
    spark = df.sparkSession
    names = F.array(*[F.lit(name) for name in shards])
    turns = F.split(F.lit(",".join(map(str, claimed_slots(shards, size)))), ",")
    table = (spark.range(1, numPartitions=1).select(F.posexplode(turns).alias("slot", "turn"))
             .select(F.col("slot").cast("long"), F.element_at(names, F.col("turn").cast("int") + 1).alias("shard")))
    return (df.drop("slot", "shard")
            .withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(size)))
            .join(F.broadcast(table), "slot", "left")
            .select(*[c for c in df.columns if c not in ("slot", "shard")], "slot", "shard"))


def document_shards(spark: SparkSession, folder: str, n_shards: int = 256) -> DataFrame:
    """The training shard of every document, stable when documents come or go."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "n_chars")
    return place_rows(docs, "doc_id", [f"shard-{i:05d}" for i in range(n_shards)])
