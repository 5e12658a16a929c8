"""A small filter over 64-bit keys that lets all wanted ones pass.

Passes over a corpus use it to leave out most rows that can't matter before they are
shuffled. Its size is fixed, so it can be sent to every task whatever the size of the
corpus. A few other keys pass too, more of them the more keys are wanted; a caller
must get right results whichever of those pass.
"""

from __future__ import annotations

import gc
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_BITS = 27  # 16 MB
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit keys."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass(frozen=True)
class KeyFilter:
    bits: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Which of the unsigned 64-bit keys may be wanted."""
        at = keys >> np.uint64(64 - FILTER_BITS)
        byte = self.bits[(at >> np.uint64(3)).astype(np.int64)]
        return (byte >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def __or__(self, other: KeyFilter) -> KeyFilter:
        return KeyFilter(self.bits | other.bits)


def key_filter(keys: DataFrame, key: str = "key") -> KeyFilter:
    """The filter of a column of keys. Spark builds it as at most 4096 bitmaps of 4 KB."""
    place = F.shiftrightunsigned(key, 64 - FILTER_BITS) + 1  # Spark numbers the bits from 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(((1 << FILTER_BITS) // 32768, 4096), np.uint8)
    for bucket, found in rows.collect():
        bits[bucket - 1] = np.frombuffer(found, np.uint8)
    del rows  # as long as it is there, so are its shuffle files
    free_shuffles(keys.sparkSession)
    return KeyFilter(bits.ravel())


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished passes.

    It does so when the driver collects its garbage, which a job of a few large passes may
    not cause for a long time. Until then the disks hold every pass at once."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
