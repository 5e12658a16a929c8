"""Round trips of the writers and readers, and the ingest stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from noctua.sources.tables import PLACE_COLUMNS, PLACES_SCHEMA
from noctua.streaming.ingest import current_table, latest_rows, start_ingest

PROPS = T.StructType([T.StructField("fsq_id", T.StringType()), T.StructField("name", T.StringType()),
                      T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
                      T.StructField("when", T.TimestampType())])


def place(fid, day, name, lat=1.0):
    return (fid, name, lat, 2.0, None, "Shop", None, None, None, None, "IN",
            dt.datetime(2024, 1, 1), day)


def test_stream_ingest_out_of_order_with_restart(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    newer = [place("x1", "2024-12-03", "new"), place("x2", "2024-12-03", "only new"),
             place("x2", "2024-12-03", "only new")]
    older = [place("x1", "2024-11-05", "old", 5.0), place("x3", "2024-11-05", "only old")]
    spark.createDataFrame(newer, PLACES_SCHEMA).write.parquet(os.path.join(src, "b1"))
    start_ingest(spark, src + "/*", table, ckpt, buckets=4).awaitTermination()
    # Stop, then the older release arrives late, then everything is read again
    # after a restart with the same checkpoint: nothing changes twice.
    spark.createDataFrame(older, PLACES_SCHEMA).write.parquet(os.path.join(src, "b2"))
    start_ingest(spark, src + "/*", table, ckpt, buckets=4).awaitTermination()
    start_ingest(spark, src + "/*", table, ckpt, buckets=4).awaitTermination()
    got = {r.fsq_id: (r.name, r.dt) for r in current_table(spark, table).collect()}
    assert got == {"x1": ("new", "2024-12-03"), "x2": ("only new", "2024-12-03"),
                   "x3": ("only old", "2024-11-05")}
    batch = spark.createDataFrame(newer + older, PLACES_SCHEMA)
    assert sorted(tuple(r) for r in latest_rows(batch).collect()) == \
        sorted(tuple(r) for r in current_table(spark, table).select(*PLACE_COLUMNS).collect())


def test_latest_rows_stay_in_their_bucket(spark):
    rows = spark.createDataFrame([place("x1", "2024-12-03", "new"), place("x1", "2024-11-05", "old")], PLACES_SCHEMA)
    merged = latest_rows(rows.selectExpr("*", "length(fsq_id) AS bucket").repartition("bucket"), "bucket")
    assert merged._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [r.name for r in merged.collect()] == ["new"]


def test_full_run_resumes_finished_stages(spark, data_root, tmp_path):
    from noctua.plans.jobs import full_run
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "run")
    first = {r.stage: r for r in full_run(spark, folder, out).collect()}
    assert all(r.status == "completed" for r in first.values())
    # A stop after some stages: drop the marker of the last one and rerun.
    os.remove(os.path.join(out, "key_findings", "_STAGE_DONE"))
    second = {r.stage: r for r in full_run(spark, folder, out).collect()}
    assert second["key_findings"].status == "completed"
    assert all(second[s].status == "resumed" for s in second if s != "key_findings")
    assert {s: r.rows for s, r in first.items()} == {s: r.rows for s, r in second.items()}
