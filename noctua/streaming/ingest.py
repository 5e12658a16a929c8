"""Keep the current place table up to date as release files arrive.

The stream reads new Parquet files of place rows (any release, in any
order). Each micro-batch is merged into the current table, which is stored
as hash buckets of fsq_id in versioned folders:

    <table>/data/v=<batch>/bucket=<k>/   rows of bucket k as of that batch
    <table>/manifest/batch=<batch>/      which version holds each bucket

A batch rewrites only the buckets its rows touch: for each, it takes the
rows of the version named by the previous manifest, adds the batch's rows
and keeps, per fsq_id, the row of the greatest release `dt` (exact repeats
once, so an older release arriving late never replaces a newer one). Then it
writes the new manifest. Outputs of batch b go to folders named after b and
are overwritten on a retry, and Structured Streaming replays an unfinished
batch with the same id and rows after a restart, so a stop at any point
loses nothing and doubles nothing. The stream's own checkpoint records which
files were read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from noctua.sources import fs
from noctua.sources.tables import PLACE_COLUMNS, PLACES_SCHEMA

DEFAULT_BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("fsq_id")), F.lit(buckets)).cast("int")


def latest_rows(df: DataFrame, *within: str) -> DataFrame:
    """One row per fsq_id from its greatest dt; exact repeats collapse. Rows that were
    already dealt out by the columns `within`, which follow from fsq_id, aren't moved again."""
    newest = Window.partitionBy(*within, "fsq_id").orderBy(F.col("dt").desc())
    ranked = df.where("fsq_id IS NOT NULL AND dt IS NOT NULL").withColumn("_rank", F.row_number().over(newest))
    return ranked.where("_rank = 1").drop("_rank")


def _manifest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """(bucket, version) of the newest complete manifest, optionally older than a batch."""
    root = os.path.join(table, "manifest")
    done = []
    for name in fs.list_names(spark, root):
        if name.startswith("batch=") and fs.exists(spark, os.path.join(root, name, "_SUCCESS")):
            b = int(name.split("=", 1)[1])
            if before is None or b < before:
                done.append(b)
    if not done:
        return None
    return spark.read.schema("bucket int, version long, buckets int").json(os.path.join(root, f"batch={max(done)}"))


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The current place table: the newest version of every bucket."""
    man = _manifest(spark, table)
    empty = spark.createDataFrame([], PLACES_SCHEMA)
    if man is None:
        return empty
    paths = [os.path.join(table, "data", f"v={r.version}", f"bucket={r.bucket}") for r in man.collect()]
    paths = [p for p in paths if fs.exists(spark, p)]
    if not paths:
        return empty
    return spark.read.schema(PLACES_SCHEMA).parquet(*paths).select(*PLACE_COLUMNS)


def merge_batch(batch: DataFrame, batch_id: int, table: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert one micro-batch of place rows into the bucketed current table. The
    number of buckets is stored with the table, and another one is refused."""
    spark = batch.sparkSession
    rows = batch.select(*PLACE_COLUMNS).where("fsq_id IS NOT NULL AND dt IS NOT NULL")
    touched = [r.bucket for r in rows.select(_bucket(buckets).alias("bucket")).distinct().collect()]
    prev = _manifest(spark, table, before=batch_id)
    held = [] if prev is None else prev.collect()
    if held and held[0].buckets not in (None, buckets):
        raise ValueError(f"{table} has {held[0].buckets} buckets, not {buckets}")
    prev_map = {r.bucket: r.version for r in held}
    old_paths = [os.path.join(table, "data", f"v={prev_map[b]}", f"bucket={b}")
                 for b in touched if b in prev_map]
    old_paths = [p for p in old_paths if fs.exists(spark, p)]
    if old_paths:
        rows = spark.read.schema(PLACES_SCHEMA).parquet(*old_paths).select(*PLACE_COLUMNS).unionByName(rows)
    # Rows move once, to their bucket, where the latest of each place is chosen.
    merged = latest_rows(rows.withColumn("bucket", _bucket(buckets)).repartition("bucket"), "bucket")
    merged.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(table, "data", f"v={batch_id}"))
    new_map = dict(prev_map) | dict.fromkeys(touched, batch_id)
    man = spark.createDataFrame([(b, v, buckets) for b, v in sorted(new_map.items())],
                                "bucket int, version long, buckets int")
    man.coalesce(1).write.mode("overwrite").json(os.path.join(table, "manifest", f"batch={batch_id}"))


def start_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                 buckets: int = DEFAULT_BUCKETS, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the stream from a folder of place Parquet files into `table`."""
    reader = spark.readStream.schema(PLACES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, table, buckets))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
