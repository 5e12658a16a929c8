"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import SparkSession

from noctua.sources import fs

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "noctua",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster pass master=None and let spark-submit decide; size
    spark.sql.shuffle.partitions to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory is not None:
        settings["spark.driver.memory"] = driver_memory
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir, with its scheme.

    Jobs write intermediate tables and their outputs below it so that every
    executor sees them. A session that names no such folder gets a fresh
    temporary one, but only when it runs on this machine alone: on a cluster
    each executor would write to its own disk, so that raises.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if current := sc.getCheckpointDir():
        # The context keeps its own files in a subfolder of the folder it was given.
        return current.rstrip("/").rpartition("/")[0]
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="noctua-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_scratch: list[str] = []


def materialize(df, name: str = "stage", codec: str = "snappy"):
    """Write `df` as Parquet to a new folder under the shared checkpoint root
    and continue from the written copy.

    Used where one intermediate table feeds several branches of a plan: the
    branches scan the written columns instead of recomputing (and
    re-planning) the whole lineage, and a lost executor does not send the job
    back to the source scan. The folder is deleted by drop_scratch, which
    also runs when Python exits.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    if not _scratch:
        atexit.register(drop_scratch)
    _scratch.append(path)
    df.write.option("compression", codec).parquet(path)
    return spark.read.parquet(path)


def drop_scratch() -> None:
    """Delete the intermediate tables that materialize wrote in this process.

    Call it once the results that read them are written or collected."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return
    while _scratch:
        fs.delete(spark, _scratch.pop())
